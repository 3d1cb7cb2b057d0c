"""Demographic features from the survey batches and covariate balance between
ever-treated and never-treated tracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.functions.stats import t_pvalue
from sylvan.sources.tables import (
    LABOUR_FORCE_CODES,
    SURVEY_BATCH1_CODES,
    SURVEY_BATCH2_CODES,
    SURVEY_KEYS,
    UNEMPLOYED_CODES,
)

FEATURES = [
    "median_hh_income", "poverty_rate", "total_population", "share_white",
    "share_black", "share_hispanic", "share_ba_plus", "unemp_rate",
]

# Balance-table rows, in report order, with their printed labels.
BALANCE_LABELS = (
    ("median_hh_income", "Median Household Income ($)"),
    ("poverty_rate", "Poverty Rate"),
    ("unemp_rate", "Unemployment Rate"),
    ("total_population", "Total Population"),
    ("share_white", "Share White"),
    ("share_black", "Share Black"),
    ("share_hispanic", "Share Hispanic"),
    ("share_ba_plus", "Share BA or Higher"),
)

# Decimals shown in the printed report: whole dollars and persons, rates to 3.
REPORT_DECIMALS = {"median_hh_income": 0, "total_population": 0}
DEFAULT_DECIMALS = 3

BA_CODES = (
    "B15002_015E", "B15002_016E", "B15002_017E", "B15002_018E",
    "B15002_032E", "B15002_033E", "B15002_034E", "B15002_035E",
)


def survey_geoid(config: StudyConfig = DEFAULT_CONFIG):
    return C.compose_id(list(SURVEY_KEYS), config.geoid_width)


def numeric_survey(batch: DataFrame, codes: Sequence[str], config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """GEOID plus every coded estimate as a number (junk and sentinels null),
    one row per tract (delivered copies collapse).

    The parser is applied to an array of the columns, so its generated code
    appears once and not once for every column."""
    values = F.transform(F.array(*codes), lambda v: C.survey_number(v, config.survey_sentinels))
    rows = batch.select(survey_geoid(config).alias("GEOID"), values.alias("values")).dropDuplicates(["GEOID"])
    return rows.select("GEOID", *[F.col("values")[i].alias(c) for i, c in enumerate(codes)])


def survey_values(batch1: DataFrame, batch2: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long form of both batches: one row per survey row and coded estimate."""

    def long(batch, codes, n):
        stacked = batch.select(
            survey_geoid(config).alias("GEOID"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("raw")) for c in codes])).alias("kv"),
        )
        return stacked.select(
            "GEOID", F.lit(n).cast("int").alias("batch"), F.col("kv.variable").alias("variable"),
            C.survey_number("kv.raw", config.survey_sentinels).alias("value"),
        )

    return long(batch1, SURVEY_BATCH1_CODES, 1).unionByName(long(batch2, SURVEY_BATCH2_CODES, 2))


def demographic_features(batch1: DataFrame, batch2: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eight features per batch-1 tract; batch-2 values join by GEOID."""
    b1 = numeric_survey(batch1, SURVEY_BATCH1_CODES, config)
    b2 = numeric_survey(batch2, SURVEY_BATCH2_CODES, config)
    w = b1.join(b2, "GEOID", "left")
    pop = F.col("B01001_001E")
    return w.select(
        "GEOID",
        F.col("B19013_001E").alias("median_hh_income"),
        C.safe_ratio("B17001_002E", "B17001_001E").alias("poverty_rate"),
        F.col("B01003_001E").alias("total_population"),
        C.safe_ratio("B02001_002E", pop).alias("share_white"),
        C.safe_ratio("B02001_003E", pop).alias("share_black"),
        C.safe_ratio("B03002_012E", pop).alias("share_hispanic"),
        C.safe_ratio(C.row_sum_strict(list(BA_CODES)), "B15002_001E").alias("share_ba_plus"),
        C.safe_ratio(C.row_sum_skipnull(list(UNEMPLOYED_CODES)), C.row_sum_skipnull(list(LABOUR_FORCE_CODES))).alias(
            "unemp_rate"
        ),
    )


def features_with_treatment(features: DataFrame, summary: DataFrame) -> DataFrame:
    """Features of tracts found both in the survey and among land tracts."""
    return summary.select("GEOID", "ever_treated").join(features, "GEOID", "inner").select(
        "GEOID", "ever_treated", *FEATURES
    )


def arm_moments(merged: DataFrame, variables: Sequence[str] = FEATURES) -> DataFrame:
    """n, mean and sample sd per variable and arm (1 treated, 0 never)."""
    long = merged.select(
        "ever_treated",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables])).alias("kv"),
    ).select("ever_treated", "kv.variable", "kv.value")
    agg = long.groupBy("variable", "ever_treated").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    spark = merged.sparkSession
    grid = spark.createDataFrame([(v, a) for v in variables for a in (1, 0)], "variable string, ever_treated int")
    return grid.join(agg, ["variable", "ever_treated"], "left").select(
        "variable",
        F.col("ever_treated").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
    )


def _arms_wide(moments: DataFrame) -> DataFrame:
    t = moments.filter(F.col("ever_treated") == 1).select(
        "variable", F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("sd").alias("s1")
    )
    c = moments.filter(F.col("ever_treated") == 0).select(
        "variable", F.col("n").alias("n0"), F.col("mean").alias("m0"), F.col("sd").alias("s0")
    )
    return t.join(c, "variable")


def welch_tests(moments: DataFrame) -> DataFrame:
    """Welch unequal-variance t statistic, degrees of freedom and two-sided
    p-value per variable; null where either arm has under two values or
    both variances are zero."""
    w = _arms_wide(moments)
    v1 = F.col("s1") * F.col("s1") / F.col("n1")
    v0 = F.col("s0") * F.col("s0") / F.col("n0")
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((v1 + v0) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m0")) / F.sqrt(v1 + v0))
    df = F.when(ok, (v1 + v0) * (v1 + v0) / (v1 * v1 / (F.col("n1") - 1) + v0 * v0 / (F.col("n0") - 1)))
    out = w.select("variable", t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", t_pvalue(F.col("t"), F.col("df")))


def balance_table(moments: DataFrame, tests: DataFrame, labels=BALANCE_LABELS) -> DataFrame:
    """One row per balance variable in report order: arm means and SDs,
    difference, significance stars and p-value."""
    order = [v for v, _ in labels]
    lab = C.label("variable", dict(labels))
    w = _arms_wide(moments).join(tests.select("variable", "p_value"), "variable", "left")
    return (
        w.filter(F.col("variable").isin(order))
        .withColumn("_ord", C.ordinal_in("variable", order))
        .orderBy("_ord")
        .select(
            lab.alias("Variable"),
            F.col("m1").alias("Treated Mean"),
            F.col("s1").alias("Treated SD"),
            F.col("m0").alias("Never-Treated Mean"),
            F.col("s0").alias("Never-Treated SD"),
            (F.col("m1") - F.col("m0")).alias("Difference"),
            C.significance_stars("p_value").alias("Stars"),
            F.col("p_value").alias("p-value"),
        )
    )


def balance_report(table: DataFrame, labels=BALANCE_LABELS) -> DataFrame:
    """Printable cells: 'mean (sd)' per arm and the difference with its stars;
    income and population to whole units, rates to three decimals."""
    decimals = {lab: REPORT_DECIMALS.get(v, DEFAULT_DECIMALS) for v, lab in labels}
    places = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, d in decimals.items() for x in (F.lit(k), F.lit(d))]), F.col("Variable")),
        F.lit(DEFAULT_DECIMALS),
    )

    def fmt(c):
        whole = F.coalesce(C.fixed_decimals(c, 0), F.lit(""))
        rate = F.coalesce(C.fixed_decimals(c, DEFAULT_DECIMALS), F.lit(""))
        return F.when(places == 0, whole).otherwise(rate)

    return table.select(
        "Variable",
        F.concat(fmt("Treated Mean"), F.lit(" ("), fmt("Treated SD"), F.lit(")")).alias("treated"),
        F.concat(fmt("Never-Treated Mean"), F.lit(" ("), fmt("Never-Treated SD"), F.lit(")")).alias("never_treated"),
        F.concat(fmt("Difference"), F.coalesce(F.col("Stars"), F.lit(""))).alias("difference"),
    )


def survey_tract_coverage(land_ids: DataFrame, batch1: DataFrame, batch2: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which standardised GEOIDs appear among land tracts and in each batch."""
    lt = land_ids.select("GEOID").distinct().withColumn("_l", F.lit(True))
    b1 = batch1.select(survey_geoid(config).alias("GEOID")).distinct().withColumn("_b1", F.lit(True))
    b2 = batch2.select(survey_geoid(config).alias("GEOID")).distinct().withColumn("_b2", F.lit(True))
    return lt.join(b1, "GEOID", "full").join(b2, "GEOID", "full").select(
        "GEOID",
        F.coalesce(F.col("_l"), F.lit(False)).alias("in_land_tracts"),
        F.coalesce(F.col("_b1"), F.lit(False)).alias("in_batch1"),
        F.coalesce(F.col("_b2"), F.lit(False)).alias("in_batch2"),
    )
