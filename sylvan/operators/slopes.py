"""The effect of one changing quantity, net of unit and period effects.

Fits ``y = unit effect + period effect + coef * x`` per group by least squares,
all jointly, on balanced or unbalanced rows.  By the Frisch-Waugh theorem the
coefficient is that of y's residuals on x's residuals, each net of the two
effects.  Errors are clustered by unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG
from sylvan.functions import columns as C
from sylvan.operators.estimate import residualize, two_way_effects
from sylvan.session import cut_lineage

EXPLAINED = 1e-12  # share of x's squares below which its residuals are rounding errors


def two_way_slope(
    df: DataFrame, y: str, x: str, by: Sequence[str] = ("OFNS_DESC",), unit: str = "GEOID", period: str = "year",
    z: float = DEFAULT_CONFIG.critical_value,
) -> DataFrame:
    """``by``..., rows, coef, se, ci_low and ci_high; the estimates are null
    where unit and period effects explain ``x`` fully.

    Both variables go through the two-way fit in one pass, as two groups.
    """
    by = list(by)
    variable = lambda name, c: F.struct(F.lit(name).alias("variable"), F.col(c).cast("double").alias("y"))
    # The fit takes untreated rows only; here every row counts.
    long = df.select(
        *by, unit, period, F.lit(0).alias("ever_treated"), F.lit(None).cast("int").alias("rel_year"),
        F.explode(F.array(variable("x", x), variable("y", y))).alias("v"),
    ).select(*by, unit, period, "ever_treated", "rel_year", "v.*")
    groups = [*by, "variable"]
    rest = residualize(long, two_way_effects(long, groups, unit, period), groups, unit, period)
    pick = lambda name, c: F.max(F.when(F.col("variable") == name, F.col(c)))
    rows = rest.groupBy(*by, unit, period).agg(pick("x", "resid").alias("x"), pick("y", "resid").alias("r"), pick("x", "y").alias("raw"))
    units = cut_lineage(rows.groupBy(*by, unit).agg(
        F.count("*").alias("rows"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("r")).alias("xy"),
        F.sum(F.col("raw") * F.col("raw")).alias("raw"),
    ))
    total = units.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("units"), F.sum("xx").alias("sum_xx"), F.sum("xy").alias("sum_xy"), F.sum("raw").alias("sum_raw")
    ).withColumn("coef", F.when(F.col("sum_xx") > EXPLAINED * F.col("sum_raw"), F.try_divide("sum_xy", "sum_xx")))
    score = F.col("xy") - F.col("coef") * F.col("xx")
    spread = units.drop("rows").join(F.broadcast(total.select(*by, "coef")), by).groupBy(*by).agg(F.sum(score * score).alias("scores"))
    factor = F.try_divide(F.col("units"), F.col("units") - 1)
    estimates = total.join(spread, by).withColumn("se", F.try_divide(F.sqrt(factor * F.col("scores")), F.col("sum_xx")))
    low, high = C.confidence_interval("coef", "se", z)
    return estimates.select(*by, "rows", "coef", "se", low.alias("ci_low"), high.alias("ci_high"))


def with_neighbour_exposure(rows: DataFrame, exposure: DataFrame) -> DataFrame:
    """``rows`` with ``exposed``: 1 from the year in which a bordering tract
    was first planted, else 0."""
    since = exposure.select("GEOID", "first_neighbour_year")
    exposed = F.coalesce((F.col("first_neighbour_year") <= F.col("year")).cast("int"), F.lit(0))
    return rows.join(since, "GEOID", "left").withColumn("exposed", exposed)


def with_planting_dose(panel: DataFrame, assignment: DataFrame) -> DataFrame:
    """``panel`` with ``dose``: the log of one plus the blocks planted in the
    tract so far, the row's year included."""
    planted = (
        assignment.groupBy("GEOID", "planting_year").agg(F.count("*").alias("n"))
        .groupBy("GEOID").agg(F.collect_list(F.struct("planting_year", "n")).alias("planted"))  # a row a year
    )
    so_far = F.aggregate(
        "planted", F.lit(0).cast("long"), lambda total, p: total + F.when(p["planting_year"] <= F.col("year"), p["n"]).otherwise(0)
    )
    return panel.join(planted, "GEOID", "left").withColumn("dose", F.log1p(F.coalesce(so_far, F.lit(0)))).drop("planted")
