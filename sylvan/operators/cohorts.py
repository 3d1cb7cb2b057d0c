"""Effects per planting cohort and year, against units not yet treated.

Pooled estimates mix early and late cohorts, and may set a newly treated unit
against one treated long before.  Here every cohort has its own effect in every
year: its mean change since the year before its treatment, less the mean change
of the units that are still untreated in both years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C


def group_time_effects(panel: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Effect on the any-crime indicator per category, cohort and year other
    than the cohort's base year, with an unequal-variance standard error.

    A change is -1, 0 or 1, so counts, sums and sums of squares are whole
    numbers and the moments are exact.  They are added up where the tracts are
    read; only one row per category, cohort and year is shuffled from a task.
    """
    outcome = F.map_from_entries(F.collect_list(F.struct("year", C.any_indicator("crime_count").cast("long"))))
    tracts = panel.groupBy("OFNS_DESC", "GEOID", "first_planting_year").agg(outcome.alias("y"))  # a tract's own years
    first_cohort = max(config.programme_start, config.year_start + 1)
    each = lambda start: F.explode(F.sequence(F.lit(start), F.lit(config.year_end)))
    changes = (
        tracts.withColumn("cohort", each(first_cohort)).withColumn("year", each(config.year_start))
        .filter(F.col("year") != F.col("cohort") - 1)
        .withColumn("change", F.col("y")[F.col("year")] - F.col("y")[F.col("cohort") - 1])
    )
    first = F.col("first_planting_year")
    arms = {"1": first == F.col("cohort"), "0": first.isNull() | (first > F.greatest("year", "cohort"))}
    moments = changes.groupBy("OFNS_DESC", "cohort", "year").agg(*[
        F.coalesce(F.sum(F.when(arm, value)), F.lit(0)).alias(name + a)
        for a, arm in arms.items()
        for name, value in (("n", F.lit(1)), ("s", F.col("change")), ("q", F.col("change") * F.col("change")))
    ]).filter("n1 > 0")

    def variance_of_mean(a):
        n, s, q = (F.col(c + a) for c in "nsq")
        return F.when(n > 1, (n * q - s * s) / (n * n * (n - 1)))

    effect = F.col("s1") / F.col("n1") - F.when(F.col("n0") > 0, F.col("s0") / F.col("n0"))
    estimates = moments.withColumn("effect", effect).withColumn("se", F.sqrt(variance_of_mean("1") + variance_of_mean("0")))
    low, high = C.confidence_interval("effect", "se", config.critical_value)
    return estimates.select(
        F.col("OFNS_DESC").alias("crime_type"), "cohort", "year", (F.col("year") - F.col("cohort")).alias("rel_year"),
        F.col("n1").alias("treated_tracts"), F.col("n0").alias("control_tracts"), "effect", "se",
        low.alias("ci_low"), high.alias("ci_high"),
    )
