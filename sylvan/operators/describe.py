"""Descriptive tables behind the study's maps, charts and printed reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C

# Display labels of the study categories (the last one breaks over two lines).
CATEGORY_LABELS = {
    "FELONY ASSAULT": "Felony Assault",
    "ROBBERY": "Robbery",
    "BURGLARY": "Burglary",
    "PETIT LARCENY": "Petit Larceny",
    "GRAND LARCENY": "Grand Larceny",
    "GRAND LARCENY OF MOTOR VEHICLE": "Grand Larceny\nof Motor Vehicle",
}


def rollout(panel: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Newly treated tracts per borough and first planting year."""
    treated = panel.filter(
        (F.col("ever_treated") == 1) & F.col("borough").isNotNull() & F.col("first_planting_year").isNotNull()
    )
    n = F.approx_count_distinct("GEOID", rsd) if approximate else F.count_distinct("GEOID")
    return treated.groupBy("borough", F.col("first_planting_year").cast("int").alias("year")).agg(
        n.cast("long").alias("tracts_treated")
    )


def rollout_pivot(roll: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year x borough table in display order; a gap is 0."""
    order = list(config.borough_order)
    return roll.groupBy("year").pivot("borough", order).agg(F.sum("tracts_treated")).na.fill(0, order).orderBy("year")


def _box_from_quartiles(values: DataFrame, quart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whiskers from quartiles: the most extreme values within 1.5 IQR of the
    box, never inside it."""
    keys = list(keys)
    q = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    hi_lim = F.col("q3") + 1.5 * F.col("iqr")
    lo_lim = F.col("q1") - 1.5 * F.col("iqr")
    whisk = values.join(F.broadcast(q), keys).groupBy(*keys).agg(
        F.max(F.when(F.col("v") <= hi_lim, F.col("v"))).alias("_hi"),
        F.min(F.when(F.col("v") >= lo_lim, F.col("v"))).alias("_lo"),
    )
    return q.join(whisk, keys, "left").select(
        *keys, "n", "q1", "median", "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("whisker_high"),
    )


def box_stats(
    df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Quartiles (linear interpolation between order statistics, or approximate
    ranks) and whiskers per group.  The exact percentile keeps one counter per
    distinct value, so it stays small for count data."""
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("v"))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    qs = F.percentile_approx("v", probs, accuracy) if approximate else F.percentile("v", probs)
    quart = v.groupBy(*keys).agg(qs.alias("_q"), F.count("v").alias("n")).select(
        *keys, "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
    return _box_from_quartiles(v, quart, keys)


def crime_box_stats(panel: DataFrame, config: StudyConfig = DEFAULT_CONFIG, approximate: bool = False) -> DataFrame:
    """Box statistics of annual tract counts per category and borough."""
    keys = ["OFNS_DESC", "borough"]
    out = box_stats(panel.filter(F.col("borough").isNotNull()), keys, "crime_count", approximate)
    out = out.withColumn("borough_order", C.ordinal_in("borough", list(config.borough_order)))
    cols = ["OFNS_DESC", "borough"] + ([] if approximate else ["borough_order"]) + [
        F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high"
    ]
    return out.select(*cols)


def treatment_timing_layer(land: DataFrame, summary: DataFrame) -> DataFrame:
    """Every land tract row with its shape, status and first planting year."""
    s = summary.select("GEOID", F.col("ever_treated").alias("_et"), F.col("first_planting_year").alias("_fy"))
    j = land.select("GEOID", "geometry").join(s, "GEOID", "left")
    et = F.coalesce(F.col("_et"), F.lit(0)).cast("int")
    return j.select(
        "GEOID", "geometry", et.alias("ever_treated"),
        F.when(et == 1, F.col("_fy")).cast("int").alias("first_planting_year"),
        F.when(et == 0, F.lit("Never treated")).otherwise(F.col("_fy").cast("string")).alias("status"),
    )


def intensity_layer(land: DataFrame, summary: DataFrame) -> DataFrame:
    """Every land tract row with its planted-block count and log intensity."""
    s = summary.select("GEOID", F.col("blocks_planted").alias("_b"))
    j = land.select("GEOID", "geometry").join(s, "GEOID", "left")
    n = F.coalesce(F.col("_b"), F.lit(0)).cast("long")
    return j.select("GEOID", "geometry", n.alias("blocks_planted"), F.when(n > 0, F.log1p(n.cast("double"))).alias("log_blocks"))


def treated_control_trends(panel: DataFrame) -> DataFrame:
    return panel.groupBy("OFNS_DESC", "year", "ever_treated").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.avg(C.any_indicator("crime_count").cast("double")).alias("any_crime_share"),
        F.avg("log_crime").alias("mean_log_crime"),
    )


def cohort_event_means(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("ever_treated") == 1).groupBy("OFNS_DESC", "cohort", "rel_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(C.any_indicator("crime_count").cast("double")).alias("any_crime_share"),
    )


def borough_year_totals(panel: DataFrame) -> DataFrame:
    return (
        panel.filter(F.col("borough").isNotNull())
        .groupBy("borough_year", "borough", "year", "OFNS_DESC")
        .agg(F.sum("crime_count").cast("long").alias("crime_count"))
    )


def event_bin_sizes(panel: DataFrame) -> DataFrame:
    return (
        panel.filter(F.col("ever_treated") == 1)
        .groupBy("OFNS_DESC", "rel_year_binned")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("GEOID").alias("tracts"),
            F.count_if(F.col("crime_count") > 0).alias("any_crime_rows"),
        )
    )


def crime_category_labels(complaints: DataFrame) -> DataFrame:
    """Every offence description found, with its display label and rows."""
    return (
        complaints.filter(F.col("OFNS_DESC").isNotNull())
        .groupBy("OFNS_DESC")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("OFNS_DESC", C.label("OFNS_DESC", CATEGORY_LABELS).alias("label"), "rows")
    )


def post_treatment_report(estimates: DataFrame, places: int = 4) -> DataFrame:
    """Post-treatment rows as fixed-point text with an interval mark."""
    e = estimates.filter(F.col("rel_year") >= 0)
    return e.select(
        "crime_type", "rel_year",
        *[C.fixed_decimals(c, places).alias(c) for c in ("coef", "se", "ci_low", "ci_high")],
        C.excludes_zero("ci_low", "ci_high").alias("sig"),
    )


def event_study_series(estimates: DataFrame) -> DataFrame:
    """Labelled estimates and bands, with the pre-treatment span to shade."""
    w = Window.partitionBy("crime_type")
    return estimates.select(
        "crime_type",
        C.label("crime_type", CATEGORY_LABELS).alias("label"),
        "rel_year", "coef", "ci_low", "ci_high",
        (F.min("rel_year").over(w) - 0.5).cast("double").alias("pre_start"),
        F.lit(-0.5).alias("pre_end"),
    )


def dense_ids(df: DataFrame, key: str, id_col: str = "tract_id", buckets: int = 64) -> DataFrame:
    """Zero-based consecutive integers for the distinct keys, without a
    single-partition window: keys are hashed into buckets, ranked inside each
    bucket, and offset by the sizes of the buckets before it."""
    k = df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(
        "_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))
    )
    sizes = k.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # the bucket table has at most ``buckets`` rows
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    ranked = k.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        key, (F.col("_off") + F.col("_rank") - 1).cast("long").alias(id_col)
    )
