"""Resampling studies on top of the event study: placebo timings and the
tract-clustered bootstrap.

Both repeat the whole two-stage fit many times.  Replicates are not run one
after another; they become one more grouping key of a single plan, so every
replicate of every category is fitted by the same grouped aggregates as the
plain event study.

Randomness comes from hashing the seed with the row's keys rather than from
``rand()``, so a recomputed partition (after a lost executor) draws the
same values and every replicate is reproducible from its seed alone.

Random orders are exact: a tract's rank inside a replicate is the number of
tracts before it in that replicate's random order.  It is computed without
gathering a replicate into one task: tracts are spread over buckets of the
random key, ranked inside their bucket, and offset by the sizes of the
buckets before it.  Bucket sizes are chosen from the number of tracts, so a
window never holds more than about ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators import estimate as E
from sylvan.operators.panel import timing_columns
from sylvan.session import cut_lineage

ROWS_PER_BUCKET = 200_000


def uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) fixed by the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def with_replicates(df: DataFrame, first: int, last: int) -> DataFrame:
    """Each row once per replicate number in ``first..last`` (a generator, not a join)."""
    return df.withColumn("replicate", F.explode(F.sequence(F.lit(first), F.lit(last))))


def random_ranks(
    items: DataFrame, key: str, seed: int, items_count: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Zero-based rank ``_rank`` of each item inside its replicate under a
    random order fixed by ``seed``.  ``items`` carries ``replicate`` and a
    unique ``key`` per replicate."""
    buckets = max(1, math.ceil(items_count / rows_per_bucket))
    keyed = items.withColumn("_u", uniform(seed, "replicate", key)).withColumn(
        "_bucket", F.floor(F.col("_u") * buckets).cast("int")
    )
    # one row per replicate and bucket
    sizes = keyed.groupBy("replicate", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("replicate").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("replicate", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("replicate", "_bucket").orderBy("_u", key)
    return (
        keyed.withColumn("_pos", F.row_number().over(inside))
        .join(offsets, ["replicate", "_bucket"])
        .withColumn("_rank", (F.col("_off") + F.col("_pos") - 1).cast("long"))
        .drop("_u", "_bucket", "_pos", "_off")
    )


# ---------------------------------------------------------------------------
# Placebo timings
# ---------------------------------------------------------------------------


def permuted_first_years(tracts: DataFrame, replicates: int, seed: int, tracts_count: int) -> DataFrame:
    """Per replicate, the tracts' first planting years (nulls included)
    shuffled among the tracts: ``replicate``, ``GEOID``,
    ``first_planting_year``.

    Replicate 0 fixes one random order of the observed values; in replicate
    r the tract ranked k in r's random order receives the value ranked k in
    that fixed order.  The number of treated tracts and each cohort's size
    are kept; only who is treated when changes.
    """
    ranked = random_ranks(
        with_replicates(tracts.select("GEOID", "first_planting_year"), 0, replicates), "GEOID", seed, tracts_count
    )
    values = ranked.filter(F.col("replicate") == 0).select("_rank", F.col("first_planting_year").alias("_fy"))
    targets = ranked.filter(F.col("replicate") > 0).select("replicate", "GEOID", "_rank")
    return targets.join(values, "_rank").select("replicate", "GEOID", F.col("_fy").alias("first_planting_year"))


def placebo_panels(
    panel: DataFrame, assigned: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The panel once per replicate with treatment timing recomputed from
    the replicate's first planting years."""
    base = panel.select("GEOID", "year", "OFNS_DESC", "crime_count", "log_crime")
    p = base.join(assigned, "GEOID").withColumn(
        "ever_treated", F.col("first_planting_year").isNotNull().cast("int")
    )
    return timing_columns(p, config)


def placebo_event_study(
    panel: DataFrame,
    tracts: DataFrame,
    replicates: int = 100,
    seed: int = 20070,
    outcome: str = "any_crime",
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Event-study coefficients per replicate, category and binned event
    time when first planting years are reassigned at random among tracts.

    ``tracts`` holds one row per panel tract with its (nullable)
    ``first_planting_year``.  Columns: replicate, OFNS_DESC, rel_year, coef.
    """
    n = tracts.count()
    # replicates x tracts rows, read by every stage below: written once
    assigned = cut_lineage(permuted_first_years(tracts, replicates, seed, n))
    by = ["replicate", "OFNS_DESC"]
    df = E.with_outcome(placebo_panels(panel, assigned, config), outcome)
    r = E.residualize(df, E.one_pass_effects(df, by), by)
    return E.second_stage(E.bin_cells(r, by), by, ref=config.reference_period, with_se=False)


def placebo_p_values(actual: DataFrame, placebo: DataFrame, by=("OFNS_DESC",)) -> DataFrame:
    """Per group and event time: the actual coefficient, the placebo
    distribution's mean and SD, and the permutation p-value
    ``(1 + #{|placebo| >= |actual|}) / (1 + replicates)``."""
    by = list(by)
    a = actual.select(*by, "rel_year", F.col("coef").alias("_actual"))
    j = placebo.join(a, [*by, "rel_year"])
    return j.groupBy(*by, "rel_year").agg(
        F.first("_actual").alias("coef"),
        F.avg("coef").alias("placebo_mean"),
        F.stddev_samp("coef").alias("placebo_sd"),
        F.count(F.lit(1)).alias("replicates"),
        ((F.sum((F.abs("coef") >= F.abs("_actual")).cast("int")) + 1) / (F.count(F.lit(1)) + 1)).alias("p_value"),
    )


# ---------------------------------------------------------------------------
# Tract-clustered bootstrap
# ---------------------------------------------------------------------------


def bootstrap_weights(tracts: DataFrame, replicates: int, seed: int, tracts_count: int) -> DataFrame:
    """Per replicate, how often each tract is drawn when ``tracts_count``
    tracts are drawn with replacement: ``replicate``, ``GEOID``, ``w``
    (tracts never drawn give no row).

    Tracts get a fixed index 0..n-1 from one random order; each of the
    replicates x n draws picks an index uniformly from a hash of its draw
    number, and draws are counted per replicate and index.
    """
    spark = tracts.sparkSession
    n = tracts_count
    index = random_ranks(with_replicates(tracts.select("GEOID"), 0, 0), "GEOID", seed, n).select("GEOID", "_rank")
    draws = spark.range(0, replicates * n)
    picks = draws.select(
        (F.floor(F.col("id") / F.lit(n)) + 1).cast("int").alias("replicate"),
        F.floor(uniform(seed + 1, "id") * F.lit(n)).cast("long").alias("_rank"),
    )
    weights = picks.groupBy("replicate", "_rank").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return weights.join(index, "_rank").select("replicate", "GEOID", "w")


def bootstrap_replicates(
    panel: DataFrame,
    weights: DataFrame,
    outcome: str = "any_crime",
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Two-stage coefficients per replicate, category and event time on the
    resampled tracts; a tract drawn w times counts w times in both stages."""
    by = ["replicate", "OFNS_DESC"]
    df = E.with_outcome(panel.join(weights, "GEOID"), outcome)
    r = E.residualize(df, E.one_pass_effects(df, by, weight="w"), by)
    return E.second_stage(E.bin_cells(r, by, weight="w"), by, ref=config.reference_period, with_se=False)


def cluster_bootstrap_event_study(
    panel: DataFrame,
    tracts: DataFrame,
    replicates: int = 200,
    seed: int = 20071,
    outcome: str = "any_crime",
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Full-sample event-study estimates with bootstrap standard errors
    from resampling tracts with replacement, first stage included.

    Columns: OFNS_DESC, rel_year, coef, se (analytic, clustered), boot_se,
    ci_low, ci_high (coef -/+ critical value x boot_se) and replicates (the
    replicates in which the bin had rows).  The reference period keeps its
    all-zero row.
    """
    n = tracts.count()
    # at most replicates x tracts rows, read by both stages: written once
    weights = cut_lineage(bootstrap_weights(tracts, replicates, seed, n))
    reps = bootstrap_replicates(panel, weights, outcome, config)
    spread = reps.groupBy("OFNS_DESC", "rel_year").agg(
        F.stddev_samp("coef").alias("boot_se"), F.count(F.lit(1)).alias("replicates")
    )
    full = E.event_study(panel, outcome, config=config)
    z = F.lit(config.critical_value)
    ref = F.col("rel_year") == config.reference_period
    out = full.join(spread, ["OFNS_DESC", "rel_year"], "left")
    return out.select(
        "OFNS_DESC",
        "rel_year",
        "coef",
        "se",
        F.when(ref, F.lit(0.0)).otherwise(F.col("boot_se")).alias("boot_se"),
        F.when(ref, F.lit(0.0)).otherwise(F.col("coef") - z * F.col("boot_se")).alias("ci_low"),
        F.when(ref, F.lit(0.0)).otherwise(F.col("coef") + z * F.col("boot_se")).alias("ci_high"),
        F.when(ref, F.lit(replicates)).otherwise(F.coalesce(F.col("replicates"), F.lit(0))).cast("long").alias("replicates"),
    )
