"""Named jobs.  Each takes ``(spark, data_dir)``, reads the raw tables of the
folder with fixed schemas and returns a DataFrame; nothing is collected.

The jobs share the stages of ``sylvan.plans.study.Study``; each builds its
own plan so Catalyst prunes the complaint scan to the columns and rows that
job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.operators import balance as B
from sylvan.operators import cohorts
from sylvan.operators import describe as D
from sylvan.operators import estimate as E
from sylvan.operators import ingest as I
from sylvan.operators import matching as M
from sylvan.operators import panel as P
from sylvan.operators import proximity as N
from sylvan.operators import reporting
from sylvan.operators import resample as R
from sylvan.operators import slopes, targeting
from sylvan.operators.spatial import points_in_zones
from sylvan.plans.study import Study
from sylvan.session import cut_lineage, save_table

Config = StudyConfig


def _study(spark, data_dir, config=DEFAULT_CONFIG) -> Study:
    return Study(spark, data_dir, config)


def _estimates(df: DataFrame, by=("OFNS_DESC",)) -> DataFrame:
    by = list(by)
    renamed = df.withColumnRenamed("OFNS_DESC", "crime_type")
    keys = ["crime_type" if c == "OFNS_DESC" else c for c in by]
    return renamed.select(*keys, "rel_year", "coef", "se", "ci_low", "ci_high").orderBy(*keys, "rel_year")


# -- ingest -------------------------------------------------------------------

def ingest_tracts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Land tracts: standardised ids, boroughs, water tracts removed; saved."""
    return save_table(_study(spark, data_dir, config).land, "land_tracts", out_dir)


def ingest_complaints(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Study complaints with their offence year and coordinates; saved."""
    return save_table(_study(spark, data_dir, config).complaints, "study_complaints", out_dir)


def complaint_rejections(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Raw complaint rows by the first study rule they fail ('kept' if none).

    One scan: rows are first counted per reason, and per point where no rule
    fails, so a point that touches several tracts still counts its rows once.
    """
    st = _study(spark, data_dir, config)
    reason = I.rejection_reason(config)
    at = [F.when(reason.isNull(), F.col(c)).alias(c) for c in ("Longitude", "Latitude")]
    points = st.table("complaints").select(reason.alias("failed"), *at).groupBy("failed", "Longitude", "Latitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    located = (
        points_in_zones(points, st.tract_index, "Longitude", "Latitude", "left")
        .select("failed", "Longitude", "Latitude", "n", F.col("GEOID").isNotNull().alias("inside"))
        .distinct()
    )
    verdict = F.coalesce("failed", F.when(F.col("inside"), "kept").otherwise("no_tract"))
    parts = located.groupBy(verdict.alias("reason")).agg(F.sum("n").alias("rows"))
    reasons = ["category", "date", "year", "coordinates", "no_tract", "kept"]
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, _ord int")
    return (
        all_reasons.join(parts, "reason", "left")
        .orderBy("_ord")
        .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )


def prepare_sites(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Programme sites with planting year and projected centroid."""
    return _study(spark, data_dir, config).sites


def planting_season_years(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Planting year of every planted block, parsed from its season text."""
    return I.planting_season_years(_study(spark, data_dir, config).table("plantings"), config)


def reproject_tract_vertices(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every land tract boundary vertex with its part, ring and position, in UTM metres."""
    return I.tract_vertices(_study(spark, data_dir, config).land, config)


# -- spatial joins ---------------------------------------------------------------

def complaint_tract_pairs(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Study complaints with every land tract containing their point (shared edges match all); saved."""
    return save_table(_study(spark, data_dir, config).pairs, "complaint_tract_pairs", out_dir)


def site_tract_assignment(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each programme site with the tracts containing its centroid, else its nearest tract."""
    return _study(spark, data_dir, config).assignment


def nearest_land_tract(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Nearest land tract and distance in metres for sites that fall inside no tract."""
    st = _study(spark, data_dir, config)
    return P.nearest_land_tract(st.sites, st.projected_index)


def crime_near_planted_blocks(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, metres: float = 100.0
) -> DataFrame:
    """Study complaints within ``metres`` of planted blocks, by category and years since planting."""
    st = _study(spark, data_dir, config)
    return N.crime_near_sites(cut_lineage(st.sites), st.complaints, metres, config)


# -- panel ------------------------------------------------------------------------

def tract_first_planting(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """First planting year of every treated land tract."""
    return _study(spark, data_dir, config).first.select("GEOID", "first_planting_year", "ever_treated")


def complaint_counts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Study complaints per tract, year and category, for the combinations that occur."""
    return _study(spark, data_dir, config).counts.select(
        "GEOID", F.col("year").cast("int"), "OFNS_DESC", F.col("crime_count").cast("long")
    )


def tract_crime_totals(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Study complaints per land tract over all years and categories, zeros included."""
    st = _study(spark, data_dir, config)
    return P.tract_crime_totals(st.tract_ids, st.pairs)


def tract_year_category_grid(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every land tract for every study year and category, with no data attached."""
    st = _study(spark, data_dir, config)
    return P.tract_year_category_grid(st.tract_ids.select("GEOID"), config).select(
        "GEOID", F.col("year").cast("int"), "OFNS_DESC"
    )


def event_time_columns(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Event time, binned event time and cohort per land tract and study year."""
    st = _study(spark, data_dir, config)
    return P.event_time_columns(st.tract_ids, st.first, config)


def build_panel(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """The balanced tract x year x category panel; it and the tract summary are saved."""
    st = _study(spark, data_dir, config)
    save_table(st.summary, "tract_summary", out_dir)
    return save_table(st.panel, "panel", out_dir)


def unit_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """One row per land tract: treatment status, first planting year, borough, planted blocks; saved."""
    return save_table(_study(spark, data_dir, config).summary, "tract_summary", out_dir)


def dense_tract_ids(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """A zero-based integer label per land tract, for grouping and clustering."""
    return D.dense_ids(_study(spark, data_dir, config).tract_ids, "GEOID", "tract_id")


def audit_counts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Row and unit counts at each stage of the panel build.

    Complaints are read once: their study rows are counted by place, year and
    category, and the panel is built from these counts.
    """
    st = Study(spark, data_dir, config)
    passed = I.rejection_reason(config).isNull()
    keys = {"year": C.parse_mdy_year("CMPLNT_FR_DT"), **{c: F.col(c) for c in ("OFNS_DESC", "Latitude", "Longitude")}}
    places = cut_lineage(
        st.table("complaints").select(passed.alias("passed"), *[F.when(passed, v).alias(c) for c, v in keys.items()])
        .groupBy("passed", *keys).agg(F.count(F.lit(1)).alias("n"))
    )
    st.counts = cut_lineage(P.counts_of_places(places.filter("passed"), st.tract_index))
    sites_all = I.planting_season_years(st.table("plantings"), config)
    assignment = st.assignment
    panel = st.panel

    def metric(name, df):
        return df.select(F.lit(name).alias("metric"), F.col("value").cast("long").alias("value"))

    cnt = F.count(F.lit(1)).alias("value")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias("value")
    parts = [
        metric("tract_rows", st.table("tracts").agg(cnt)),
        metric("water_tracts", I.water_tract_ids(st.table("tracts"), config).agg(cnt)),
        metric("land_tracts", st.tract_ids.agg(cnt)),
        metric("complaint_rows", places.agg(total("n"))),
        metric("study_complaints", places.filter("passed").agg(total("n"))),
        metric("complaint_tract_pairs", st.counts.agg(total("crime_count"))),
        metric("site_rows", sites_all.agg(cnt)),
        metric("sites_from_2007", st.sites.agg(cnt)),
        metric("sites_nearest", assignment.filter(F.col("matched_by") == "nearest").agg(cnt)),
        metric("treated_tracts", st.first.agg(cnt)),
        metric("never_treated_tracts", st.summary.filter(F.col("ever_treated") == 0).agg(cnt)),
        metric("panel_rows", panel.agg(cnt)),
        metric("panel_years", panel.agg(F.count_distinct("year").alias("value"))),
        metric("panel_categories", panel.agg(F.count_distinct("OFNS_DESC").alias("value"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- event study ------------------------------------------------------------------

def event_study(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Two-stage event-study estimates per category and binned event time; saved."""
    estimates = _estimates(E.event_study(_study(spark, data_dir, config).panel, "any_crime", config=config))
    return save_table(estimates, "estimates", out_dir).orderBy("crime_type", "rel_year")


def event_study_log_counts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The event study with log(1 + count) as the outcome."""
    return _estimates(E.event_study(_study(spark, data_dir, config).panel, "log_crime", config=config))


def event_study_by_borough(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The event study fitted separately per borough and category."""
    panel = _study(spark, data_dir, config).panel.filter(F.col("borough").isNotNull())
    return _estimates(E.event_study(panel, "any_crime", by=("borough", "OFNS_DESC"), config=config),
                      by=("borough", "OFNS_DESC"))


def event_study_pooled(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The event study with one outcome for all study categories together:
    any study complaint in the tract-year."""
    return _estimates(E.event_study(P.pool_categories(_study(spark, data_dir, config).panel), "any_crime",
                                    config=config))


def event_study_two_way_first_stage(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The event study with tract and year effects fitted jointly by least squares."""
    return _estimates(E.event_study(_study(spark, data_dir, config).panel, "any_crime", first_stage="two_way",
                                    config=config))


def event_study_ols(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The event study with its second stage fitted by general least squares
    and a cluster sandwich, as a check on the closed form."""
    return _estimates(E.event_study_ols(_study(spark, data_dir, config).panel, "any_crime", config=config))


def pretrend_test(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Joint clustered test per category that all pre-treatment coefficients are zero."""
    t = E.pretrend_test(_study(spark, data_dir, config).panel, "any_crime", config=config)
    return t.select(F.col("OFNS_DESC").alias("crime_type"), F.col("terms").alias("pre_bins"), "wald", "f_stat",
                    "df_num", "df_den", "p_value").orderBy("crime_type")


def untreated_sample(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Panel rows usable for the first stage: never treated or not yet treated."""
    return E.untreated_sample(_study(spark, data_dir, config).panel).select(
        "GEOID", "year", "OFNS_DESC", "crime_count", "ever_treated", "rel_year", "any_crime"
    )


def untreated_fixed_effects(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """First-stage overall, tract and year effects per category, in long form."""
    return E.fixed_effects_table(_study(spark, data_dir, config).panel).select(
        "OFNS_DESC", "kind", "id", "effect", F.col("rows").cast("long")
    )


def residualized_outcomes(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Any-crime outcome net of first-stage effects for every panel row."""
    r = E.residualized_outcomes(_study(spark, data_dir, config).panel)
    return r.select("GEOID", "year", "OFNS_DESC", F.col("y").cast("int").alias("any_crime"), "resid")


def attach_group_means(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Untreated panel rows with their tract's, year's and category's mean outcome."""
    panel = _study(spark, data_dir, config).panel.withColumn("any_crime", C.any_indicator("crime_count"))
    return E.attach_group_means(panel, value="any_crime").select(
        "GEOID", "year", "OFNS_DESC", "any_crime", F.col("unit_mean").alias("tract_mean"),
        F.col("period_mean").alias("year_mean"), F.col("overall_mean").alias("grand_mean"),
    )


def borough_agreement(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Study complaints by the borough they name and the borough they lie in."""
    st = _study(spark, data_dir, config)
    return P.borough_agreement(
        I.study_complaints(st.table("complaints"), config, keep=("BORO_NM",)), st.tract_index, st.tract_ids
    )


def neighbour_planting_exposure(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per land tract: bordering tracts, how many were planted, and since when."""
    st = _study(spark, data_dir, config)
    return P.neighbour_exposure(st.land, st.summary)


def group_time_effects(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Effect of planting per category, cohort and year against tracts not yet planted."""
    return cohorts.group_time_effects(_study(spark, data_dir, config).panel, config)


def neighbour_spillover(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Change in any crime in tracts not yet planted once a bordering tract is planted."""
    st = _study(spark, data_dir, config)
    exposure = P.neighbour_exposure(st.land, st.summary)
    rows = cut_lineage(slopes.with_neighbour_exposure(E.untreated_sample(st.panel), exposure))
    exposed = rows.groupBy("OFNS_DESC").agg(F.sum("exposed").alias("exposed_rows"))
    return slopes.two_way_slope(rows, "any_crime", "exposed", z=config.critical_value).join(exposed, "OFNS_DESC").select(
        F.col("OFNS_DESC").alias("crime_type"), "rows", "exposed_rows", "coef", "se", "ci_low", "ci_high"
    )


def planting_intensity_effect(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Change in any crime with the log of the blocks planted in the tract so far."""
    st = _study(spark, data_dir, config)
    rows = cut_lineage(slopes.with_planting_dose(E.with_outcome(st.panel), st.assignment))
    return slopes.two_way_slope(rows, "y", "dose", z=config.critical_value).drop("rows").withColumnRenamed("OFNS_DESC", "crime_type")


def street_and_reporting_shares(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Where study complaints happened and how soon they were reported, before and after planting."""
    st = _study(spark, data_dir, config)
    details = I.study_complaints(st.table("complaints"), config, keep=("PREM_TYP_DESC", "CMPLNT_FR_DT", "RPT_DT"))
    return reporting.street_and_reporting_shares(details, st.tract_index, st.summary)


def _fitted(spark, data_dir, config):
    st = _study(spark, data_dir, config)
    r = E.residualized_outcomes(st.panel)
    est = E.event_study(st.panel, "any_crime", config=config).select(
        "OFNS_DESC", F.col("rel_year").alias("rel_year_binned"), "coef"
    )
    return r, est


def event_study_residuals(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Second-stage fitted values and residuals of every ever-treated panel row."""
    r, est = _fitted(spark, data_dir, config)
    t = r.filter(F.col("ever_treated") == 1).join(F.broadcast(est), ["OFNS_DESC", "rel_year_binned"], "left")
    fitted = F.when(F.col("rel_year_binned") == config.reference_period, F.lit(0.0)).otherwise(
        F.coalesce(F.col("coef"), F.lit(0.0))
    )
    return t.select(
        "GEOID", "year", "OFNS_DESC", "rel_year_binned", "resid", fitted.alias("fitted"),
        (F.col("resid") - fitted).alias("second_resid"),
    )


def cluster_scores(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per tract and bin score sums behind the clustered variance of each coefficient."""
    r, est = _fitted(spark, data_dir, config)
    cells = E.bin_cells(r, ["OFNS_DESC"]).filter(F.col("bin") != config.reference_period)
    return cells.join(
        F.broadcast(est.withColumnRenamed("rel_year_binned", "bin")), ["OFNS_DESC", "bin"]
    ).select(
        "OFNS_DESC", "GEOID", F.col("bin").alias("rel_year_binned"), F.col("m").cast("long").alias("rows"),
        F.col("S").alias("resid_sum"), (F.col("S") - F.col("m") * F.col("coef")).alias("score"),
    )


def event_bin_sizes(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows and tracts behind each category's event-time bin in the second stage."""
    return D.event_bin_sizes(_study(spark, data_dir, config).panel)


def event_time_dummies(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Ever-treated panel rows with one 0/1 column ``d_<bin>`` per observed
    binned event time other than the reference period.  The observed bins
    are a distinct over at most the event window's width of values."""
    panel = _study(spark, data_dir, config).panel.filter(F.col("ever_treated") == 1)
    bins = sorted(
        r[0] for r in panel.select("rel_year_binned").distinct().collect()
        if r[0] is not None and r[0] != config.reference_period
    )
    def name(b):
        return f"d_{b}" if b >= 0 else f"d_m{-b}"

    return panel.select(
        "GEOID", "year", "OFNS_DESC", "rel_year_binned",
        *[(F.col("rel_year_binned") == b).cast("int").alias(name(b)) for b in bins],
    )


def post_treatment_report(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Post-treatment estimates as four-decimal text, marked where the interval excludes zero."""
    return D.post_treatment_report(event_study(spark, data_dir, config)).orderBy("crime_type", "rel_year")


def event_study_series(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Labelled estimates and bands per category and event time, with the pre-period span."""
    return D.event_study_series(event_study(spark, data_dir, config))


def _tract_timing(st: Study) -> DataFrame:
    """One row per land tract with its first planting year (null if none)."""
    return st.tract_ids.select("GEOID").join(st.first.select("GEOID", "first_planting_year"), "GEOID", "left")


def placebo_event_study(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, replicates: int = 100, seed: int = 20070
) -> DataFrame:
    """Event-study coefficients with first planting years shuffled among
    land tracts, one set per replicate: the placebo distribution."""
    st = _study(spark, data_dir, config)
    est = R.placebo_event_study(st.panel, _tract_timing(st), replicates, seed, config=config)
    return est.select("replicate", F.col("OFNS_DESC").alias("crime_type"), "rel_year", "coef").orderBy(
        "replicate", "crime_type", "rel_year"
    )


def placebo_p_values(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, replicates: int = 100, seed: int = 20070
) -> DataFrame:
    """Actual coefficients set against the placebo distribution, with the
    permutation p-value of each."""
    st = _study(spark, data_dir, config)
    placebo = R.placebo_event_study(st.panel, _tract_timing(st), replicates, seed, config=config)
    actual = E.event_study(st.panel, "any_crime", config=config).filter(
        F.col("rel_year") != config.reference_period
    )
    return R.placebo_p_values(actual, placebo).select(
        F.col("OFNS_DESC").alias("crime_type"), "rel_year", "coef", "placebo_mean", "placebo_sd", "replicates",
        "p_value",
    ).orderBy("crime_type", "rel_year")


def cluster_bootstrap_event_study(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, replicates: int = 200, seed: int = 20071
) -> DataFrame:
    """Event-study estimates with standard errors from resampling tracts
    with replacement, the first stage refitted in every replicate."""
    st = _study(spark, data_dir, config)
    out = R.cluster_bootstrap_event_study(st.panel, st.tract_ids.select("GEOID"), replicates, seed, config=config)
    return out.select(
        F.col("OFNS_DESC").alias("crime_type"), "rel_year", "coef", "se", "boot_se", "ci_low", "ci_high",
        "replicates",
    ).orderBy("crime_type", "rel_year")


# -- descriptive --------------------------------------------------------------------

def treatment_timing_layer(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every land tract with its shape, treatment status and first planting year (map layer)."""
    st = _study(spark, data_dir, config)
    return D.treatment_timing_layer(st.land, st.summary)


def intensity_layer(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every land tract with its planted blocks and a log intensity where positive (map layer)."""
    st = _study(spark, data_dir, config)
    return D.intensity_layer(st.land, st.summary)


def rollout(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Newly treated tracts per borough and first planting year."""
    return D.rollout(_study(spark, data_dir, config).panel)


def rollout_table(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Newly treated tracts as a year by borough table, gaps 0."""
    return D.rollout_pivot(D.rollout(_study(spark, data_dir, config).panel), config)


def approx_rollout(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Newly treated tracts per borough and first planting year, from approximate distinct counts."""
    return D.rollout(_study(spark, data_dir, config).panel, approximate=True)


def crime_box_stats(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Box-plot statistics of annual tract crime counts per category and borough, zeros included."""
    return D.crime_box_stats(_study(spark, data_dir, config).panel, config)


def approx_crime_box_stats(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Box-plot statistics per category and borough from approximate quantiles."""
    return D.crime_box_stats(_study(spark, data_dir, config).panel, config, approximate=True)


def treated_control_trends(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Yearly share of tract-years with any crime, ever-treated against never-treated."""
    return D.treated_control_trends(_study(spark, data_dir, config).panel)


def cohort_event_means(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Mean any-crime indicator per cohort, category and event time."""
    return D.cohort_event_means(_study(spark, data_dir, config).panel)


def borough_year_totals(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Study complaint totals per borough, year and category over land tracts, zeros included."""
    st = _study(spark, data_dir, config)
    return D.borough_year_totals(P.complaint_grid(st.tract_ids, st.counts, config))


def crime_category_labels(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Display label of every offence description found in complaints."""
    return D.crime_category_labels(_study(spark, data_dir, config).table("complaints"))


# -- survey and balance -------------------------------------------------------------

def survey_values(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Survey estimates of both batches as numbers, one row per tract and coded variable."""
    st = _study(spark, data_dir, config)
    return B.survey_values(st.table("acs_batch1"), st.table("acs_batch2"), config)


def demographic_features(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Eight demographic features per surveyed tract."""
    st = _study(spark, data_dir, config)
    return B.demographic_features(st.table("acs_batch1"), st.table("acs_batch2"), config)


def features_with_treatment(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Demographic features of surveyed land tracts with their treatment status."""
    st = _study(spark, data_dir, config)
    return B.features_with_treatment(demographic_features(spark, data_dir, config), st.summary)


def matched_controls(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """For every planted tract the never-planted tract most like it in demographics."""
    return M.matched_controls(features_with_treatment(spark, data_dir, config))


def planting_targeting(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """How far earlier crime and demographics tell when a tract is first planted."""
    st = _study(spark, data_dir, config)
    features = features_with_treatment(spark, data_dir, config)
    return targeting.planting_targeting(features, st.summary, st.panel, config)


def arm_moments(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Count, mean and sample SD of each feature for treated and never-treated tracts."""
    return B.arm_moments(features_with_treatment(spark, data_dir, config))


def welch_tests(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Welch t statistic, degrees of freedom and two-sided p-value per feature."""
    return B.welch_tests(arm_moments(spark, data_dir, config))


def balance_table(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Treated versus never-treated means, SDs, difference, stars, p-value."""
    m = arm_moments(spark, data_dir, config)
    return B.balance_table(m, B.welch_tests(m))


def balance_report(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Printable balance table: mean (sd) cells per arm and a starred difference."""
    return B.balance_report(balance_table(spark, data_dir, config))


def survey_tract_coverage(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Which tract ids are land tracts and which appear in each survey batch."""
    st = _study(spark, data_dir, config)
    return B.survey_tract_coverage(st.tract_ids, st.table("acs_batch1"), st.table("acs_batch2"), config)
