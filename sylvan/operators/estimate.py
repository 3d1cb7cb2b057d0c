"""Two-stage difference-in-differences event study, as grouped sums.

Stage 1 estimates unit (tract) and period (year) effects on the untreated
rows only: rows of never-treated units and rows of treated units before
their first treatment.  Two first stages are offered:

* ``means`` (the default): one-pass group means,
  ``mu`` = mean y, unit effect = unit mean - mu, period effect = period
  mean - mu.  On an unbalanced untreated sample (staggered treatment makes
  it unbalanced) these are not least-squares two-way effects.
* ``two_way`` (the textbook two-stage method): the least-squares fit of
  ``y = mu + a_unit + b_period`` on the untreated rows, with row-weighted
  sums of ``a`` and ``b`` equal to zero.

Stage 2 keeps every row of ever-treated units and regresses the residual
``y - a - b - mu`` (a missing effect counts as 0) on one dummy per binned
event time except the reference period, with no intercept.  The dummies are
mutually exclusive, so the normal matrix is diagonal and the fit reduces to
sums per (group, unit, bin):

    coef_b = sum_g S_gb / N_b
    se_b   = sqrt(c * sum_g (S_gb - m_gb * coef_b)^2) / N_b
    c      = G/(G-1) * (n-1)/(n-k)

where S_gb and m_gb are the residual sum and row count of unit g in bin b,
N_b the bin's rows, n and G the rows and units in the second-stage sample
(reference-period rows included) and k the number of estimated bins.  This
is exactly the pseudo-inverse least-squares solution and the unit-clustered
sandwich variance, without forming any matrix.  Standard errors ignore the
first stage's own uncertainty, and a coefficient is a bin mean rather than a
difference from the reference period, whose all-zero row is appended.

Every step is a grouped aggregate or a join on small keyed tables, so all
categories (and boroughs, replicates, ...) are fitted in one plan, and the
work is linear in the panel rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.session import cut_lineage

ESTIMATE_COLUMNS = ["rel_year", "coef", "se", "ci_low", "ci_high"]


def untreated_rule() -> Column:
    """Never treated, or not yet treated (negative or null event time)."""
    return (F.col("ever_treated") == 0) | (F.col("rel_year") < 0) | F.col("rel_year").isNull()


def with_outcome(panel: DataFrame, outcome: str = "any_crime") -> DataFrame:
    """Adds column ``y``: the any-crime indicator or the log count."""
    if outcome == "any_crime":
        return panel.withColumn("y", C.any_indicator("crime_count").cast("double"))
    if outcome == "log_crime":
        return panel.withColumn("y", F.col("log_crime").cast("double"))
    return panel.withColumn("y", F.col(outcome).cast("double"))


def untreated_sample(panel: DataFrame) -> DataFrame:
    """Panel rows usable for the first stage, with the any-crime outcome."""
    return panel.filter(untreated_rule()).withColumn("any_crime", C.any_indicator("crime_count"))


# ---------------------------------------------------------------------------
# Stage 1
# ---------------------------------------------------------------------------


def one_pass_effects(
    df: DataFrame, by: Sequence[str], unit: str = "GEOID", period: str = "year", weight: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unit effects, period effects and the overall mean from plain group
    means over the untreated rows of ``df`` (which carries ``y``).

    The three levels come from one grouping-sets aggregate, so the untreated
    rows are read and shuffled once.
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1.0)
    u = df.filter(untreated_rule())
    agg = u.groupingSets([[*by, unit], [*by, period], by], *by, unit, period).agg(
        F.sum(w * F.col("y")).alias("_sy"),
        F.sum(w).alias("_sw"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"),
    )
    agg = agg.withColumn("_mean", F.col("_sy") / F.col("_sw"))
    mu = agg.filter(F.col("_gid") == 3).select(*by, F.col("_mean").alias("mu"), "rows")
    unit_means = agg.filter(F.col("_gid") == 1).select(*by, unit, F.col("_mean").alias("_m"), "rows")
    period_means = agg.filter(F.col("_gid") == 2).select(*by, period, F.col("_mean").alias("_m"), "rows")
    unit_fx = unit_means.join(mu.select(*by, "mu"), by).select(
        *by, unit, (F.col("_m") - F.col("mu")).alias("unit_effect"), "rows"
    )
    period_fx = period_means.join(F.broadcast(mu.select(*by, "mu")), by).select(
        *by, period, (F.col("_m") - F.col("mu")).alias("period_effect"), "rows"
    )
    return unit_fx, period_fx, mu


def attach_group_means(
    df: DataFrame, by: Sequence[str] = ("OFNS_DESC",), unit: str = "GEOID", period: str = "year", value: str = "y"
) -> DataFrame:
    """The untreated rows of ``df`` with their unit mean, period mean and
    overall mean of ``value`` attached (``unit_mean``, ``period_mean``,
    ``overall_mean``), per group.

    A unit's rows are few (one per period), so its mean is a window over
    them; a period or a whole group spans every unit, so those means are
    aggregated first and joined back (small: groups x periods rows).
    """
    by = list(by)
    u = df.filter(untreated_rule())
    per_period = u.groupBy(*by, period).agg(F.avg(value).alias("period_mean"))
    overall = u.groupBy(*by).agg(F.avg(value).alias("overall_mean"))
    return (
        u.withColumn("unit_mean", F.avg(value).over(Window.partitionBy(*by, unit)))
        .join(per_period, [*by, period], "left")
        .join(overall, by, "left")
    )


def _solve_two_way(keys, sigs: pd.DataFrame, years: pd.DataFrame) -> pd.DataFrame:
    """Least-squares period effects for one group from its aggregates.

    ``sigs``: one row per distinct set of untreated periods (``sig``) with the
    number of units having it.  ``years``: per period the sum over its
    untreated rows of (y - unit mean).  Eliminating the unit effects leaves a
    small system in the period effects only:

        n_t b_t - sum_s b_s sum_{units with t, s} 1/|T_unit| = r_t
    """
    key_cols = [c for c in sigs.columns if c not in ("sig", "units")]
    periods = sorted({int(p) for s in sigs["sig"] for p in s} | {int(p) for p in years["period"]})
    pos = {p: i for i, p in enumerate(periods)}
    t = len(periods)
    m = np.zeros((t, t))
    for s, cnt in zip(sigs["sig"], sigs["units"]):
        idx = [pos[int(p)] for p in s]
        if not idx:
            continue
        m[idx, idx] += cnt
        m[np.ix_(idx, idx)] -= cnt / len(idx)
    r = np.zeros(t)
    for p, v in zip(years["period"], years["r"]):
        r[pos[int(p)]] += v
    b = np.linalg.lstsq(m, r, rcond=None)[0] if t else np.zeros(0)
    key_vals = {c: (sigs[c].iloc[0] if len(sigs) else years[c].iloc[0]) for c in key_cols}
    out = [
        {**key_vals, "kind": "period", "period": p, "sig": "", "value": float(b[pos[p]])} for p in periods
    ]
    for s in sigs["sig"]:
        ps = [int(p) for p in s]
        avg = float(np.mean([b[pos[p]] for p in ps])) if ps else 0.0
        out.append({**key_vals, "kind": "sig", "period": None, "sig": ",".join(str(p) for p in ps), "value": avg})
    cols = key_cols + ["kind", "period", "sig", "value"]
    return pd.DataFrame(out, columns=cols)


def two_way_effects(
    df: DataFrame, by: Sequence[str], unit: str = "GEOID", period: str = "year"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unit effects, period effects and mean from the least-squares two-way
    fit on the untreated rows, normalised so their row-weighted sums are 0.

    Units are summarised by the set of periods they are untreated in; for a
    balanced panel that set is determined by the cohort, so the per-group
    system has as many rows as periods and the Python step sees only
    aggregates (one row per period set and per period).
    """
    by = list(by)
    u = df.filter(untreated_rule()).select(*by, unit, F.col(period).cast("int").alias("_p"), "y")
    per_unit = u.groupBy(*by, unit).agg(
        F.avg("y").alias("_ybar"),
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_set("_p")).alias("sig"),
    )
    sigs = per_unit.groupBy(*by, "sig").agg(F.count(F.lit(1)).alias("units"))
    years = (
        u.join(per_unit.select(*by, unit, "_ybar"), [*by, unit])
        .groupBy(*by, "_p")
        .agg(F.sum(F.col("y") - F.col("_ybar")).alias("r"))
        .withColumnRenamed("_p", "period")
    )
    key_fields = [f for f in df.schema.fields if f.name in by]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in sorted(key_fields, key=lambda f: by.index(f.name))]
        + [
            T.StructField("kind", T.StringType()),
            T.StructField("period", T.IntegerType()),
            T.StructField("sig", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    # fresh column ids, so the two sides of the cogroup resolve unambiguously
    sigs = sigs.select(*[F.col(c).alias(c) for c in sigs.columns])
    years = years.select(*[F.col(c).alias(c) for c in years.columns])
    # a few rows per group, read by two branches below: solved once and written
    solved = cut_lineage(sigs.groupBy(*by).cogroup(years.groupBy(*by)).applyInPandas(_solve_two_way, out_schema))
    b = solved.filter(F.col("kind") == "period").select(*by, F.col("period").alias("_p"), F.col("value").alias("_b"))
    sig_avg = solved.filter(F.col("kind") == "sig").select(*by, F.col("sig").alias("_sig"), F.col("value").alias("_avgb"))
    a = per_unit.withColumn("_sig", F.array_join("sig", ",")).join(sig_avg, [*by, "_sig"]).select(
        *by, unit, (F.col("_ybar") - F.col("_avgb")).alias("_a"), "_n"
    )
    n_t = u.groupBy(*by, "_p").agg(F.count(F.lit(1)).alias("_nt"))
    a_bar = a.groupBy(*by).agg((F.sum(F.col("_a") * F.col("_n")) / F.sum("_n")).alias("_abar"))
    b_bar = b.join(n_t, [*by, "_p"]).groupBy(*by).agg(
        (F.sum(F.col("_b") * F.col("_nt")) / F.sum("_nt")).alias("_bbar"),
        F.sum("_nt").alias("rows"),
    )
    mu = a_bar.join(b_bar, by).select(*by, (F.col("_abar") + F.col("_bbar")).alias("mu"), "rows")
    unit_fx = a.join(a_bar, by).select(*by, unit, (F.col("_a") - F.col("_abar")).alias("unit_effect"), F.col("_n").alias("rows"))
    period_fx = (
        b.join(b_bar, by)
        .join(n_t, [*by, "_p"])
        .select(*by, F.col("_p").alias(period), (F.col("_b") - F.col("_bbar")).alias("period_effect"), F.col("_nt").alias("rows"))
    )
    return unit_fx, period_fx, mu


def residualize(
    df: DataFrame,
    effects: tuple[DataFrame, DataFrame, DataFrame],
    by: Sequence[str],
    unit: str = "GEOID",
    period: str = "year",
) -> DataFrame:
    """Adds ``resid = y - unit effect - period effect - mu``; an effect with
    no untreated row behind it counts as 0.  Period effects and means are
    bounded by groups x periods and are broadcast."""
    by = list(by)
    unit_fx, period_fx, mu = effects
    return (
        df.join(unit_fx.select(*by, unit, "unit_effect"), [*by, unit], "left")
        .join(F.broadcast(period_fx.select(*by, period, "period_effect")), [*by, period], "left")
        .join(F.broadcast(mu.select(*by, "mu")), by, "left")
        .withColumn(
            "resid",
            F.col("y")
            - F.coalesce(F.col("unit_effect"), F.lit(0.0))
            - F.coalesce(F.col("period_effect"), F.lit(0.0))
            - F.coalesce(F.col("mu"), F.lit(0.0)),
        )
    )


# ---------------------------------------------------------------------------
# Stage 2
# ---------------------------------------------------------------------------


def bin_cells(resid: DataFrame, by: Sequence[str], unit: str = "GEOID", weight: str | None = None) -> DataFrame:
    """Residual sums and row counts per group, unit and bin over the rows of
    ever-treated units (reference bin included)."""
    w = F.col(weight) if weight else F.lit(1.0)
    return (
        resid.filter(F.col("ever_treated") == 1)
        .groupBy(*by, unit, F.col("rel_year_binned").alias("bin"))
        .agg(F.sum(w * F.col("resid")).alias("S"), F.sum(w).alias("m"))
    )


def second_stage(
    cells: DataFrame,
    by: Sequence[str],
    unit: str = "GEOID",
    ref: int = DEFAULT_CONFIG.reference_period,
    z: float = DEFAULT_CONFIG.critical_value,
    with_se: bool = True,
) -> DataFrame:
    """Coefficients (and clustered errors) per group and bin other than ``ref``."""
    by = list(by)
    per_bin = cells.filter(F.col("bin") != ref).groupBy(*by, "bin").agg(
        (F.sum("S") / F.sum("m")).alias("coef"), F.sum("m").alias("_nb")
    )
    if not with_se:
        return per_bin.select(*by, F.col("bin").cast("int").alias("rel_year"), "coef")
    per_group = cells.groupBy(*by).agg(
        F.sum("m").alias("_rows"),
        F.count_distinct(unit).alias("_units"),
        F.count_distinct(F.when(F.col("bin") != ref, F.col("bin"))).alias("_bins"),
    )
    scores = (
        cells.filter(F.col("bin") != ref)
        .join(per_bin.select(*by, "bin", "coef"), [*by, "bin"])
        .groupBy(*by, "bin")
        .agg(F.sum(F.pow(F.col("S") - F.col("m") * F.col("coef"), 2)).alias("Q"))
    )
    factor = F.when(
        (F.col("_units") >= 2) & (F.col("_rows") > F.col("_bins")),
        F.col("_units") / (F.col("_units") - 1) * (F.col("_rows") - 1) / (F.col("_rows") - F.col("_bins")),
    )
    est = (
        per_bin.join(scores, [*by, "bin"])
        .join(F.broadcast(per_group), by)
        .withColumn("se", F.sqrt(factor * F.col("Q")) / F.col("_nb"))
    )
    lo, hi = C.confidence_interval("coef", "se", z)
    return est.select(*by, F.col("bin").cast("int").alias("rel_year"), "coef", "se", lo.alias("ci_low"), hi.alias("ci_high"))


def add_reference_rows(est: DataFrame, groups: DataFrame, by: Sequence[str], ref: int = DEFAULT_CONFIG.reference_period) -> DataFrame:
    """Appends one all-zero row at the reference period per group."""
    zero = F.lit(0.0)
    refs = groups.select(*by).distinct().select(
        *by, F.lit(ref).cast("int").alias("rel_year"), zero.alias("coef"), zero.alias("se"),
        zero.alias("ci_low"), zero.alias("ci_high"),
    )
    return est.unionByName(refs)


def event_study(
    panel: DataFrame,
    outcome: str = "any_crime",
    by: Sequence[str] = ("OFNS_DESC",),
    first_stage: str = "means",
    config: StudyConfig = DEFAULT_CONFIG,
    unit: str = "GEOID",
    period: str = "year",
) -> DataFrame:
    """Two-stage event-study estimates per group and binned event time, with
    the reference row appended.  Columns: ``by``..., rel_year, coef, se,
    ci_low, ci_high."""
    by = list(by)
    df = with_outcome(panel, outcome)
    effects = (two_way_effects if first_stage == "two_way" else one_pass_effects)(df, by, unit, period)
    r = residualize(df, effects, by, unit, period)
    est = second_stage(bin_cells(r, by, unit), by, unit, config.reference_period, config.critical_value)
    return add_reference_rows(est, df, by, config.reference_period)


def residualized_outcomes(panel: DataFrame, by: Sequence[str] = ("OFNS_DESC",), first_stage: str = "means") -> DataFrame:
    df = with_outcome(panel, "any_crime")
    effects = (two_way_effects if first_stage == "two_way" else one_pass_effects)(df, list(by))
    return residualize(df, effects, list(by))


def fixed_effects_table(panel: DataFrame, by: Sequence[str] = ("OFNS_DESC",)) -> DataFrame:
    """First-stage effects in long form: kind 'overall', 'unit' or 'year'."""
    by = list(by)
    unit_fx, period_fx, mu = one_pass_effects(with_outcome(panel, "any_crime"), by)
    return (
        mu.select(*by, F.lit("overall").alias("kind"), F.lit("").alias("id"), F.col("mu").alias("effect"), "rows")
        .unionByName(unit_fx.select(*by, F.lit("unit").alias("kind"), F.col("GEOID").alias("id"),
                                    F.col("unit_effect").alias("effect"), "rows"))
        .unionByName(period_fx.select(*by, F.lit("year").alias("kind"), F.col("year").cast("string").alias("id"),
                                      F.col("period_effect").alias("effect"), "rows"))
    )


def _second_stage_design(panel, outcome, by, config, unit, period):
    """First-stage residuals of ever-treated rows with one 0/1 column per
    event time of the window except the reference period."""
    df = with_outcome(panel, outcome)
    r = residualize(df, one_pass_effects(df, by, unit, period), by, unit, period).filter(F.col("ever_treated") == 1)
    bins = [b for b in range(config.rel_year_min, config.rel_year_max + 1) if b != config.reference_period]
    names = [f"_d{i}" for i in range(len(bins))]
    dummies = [F.coalesce((F.col("rel_year_binned") == b).cast("double"), F.lit(0.0)).alias(n)
               for b, n in zip(bins, names)]
    return df, r.select(*by, unit, "resid", *dummies), bins, names


def event_study_ols(
    panel: DataFrame,
    outcome: str = "any_crime",
    by: Sequence[str] = ("OFNS_DESC",),
    config: StudyConfig = DEFAULT_CONFIG,
    unit: str = "GEOID",
    period: str = "year",
) -> DataFrame:
    """The event study's second stage fitted by general least squares: one
    dummy column per event time of the window except the reference period,
    pseudo-inverse coefficients and the unit-clustered sandwich variance.

    It makes no use of the dummies being exclusive, so it cross-checks the
    grouped-sum closed form of ``event_study``; bins never observed in a
    group are left out, as there.  Same columns as ``event_study``.
    """
    from sylvan.operators.regression import clustered_ols

    by = list(by)
    df, x, bins, names = _second_stage_design(panel, outcome, by, config, unit, period)
    est = clustered_ols(x, "resid", names, by, unit, terms=bins).filter(F.col("observed"))
    lo, hi = C.confidence_interval("coef", "se", config.critical_value)
    est = est.select(*by, F.col("term").cast("int").alias("rel_year"), "coef", "se", lo.alias("ci_low"),
                     hi.alias("ci_high"))
    return add_reference_rows(est, df, by, config.reference_period)


def pretrend_test(
    panel: DataFrame,
    outcome: str = "any_crime",
    by: Sequence[str] = ("OFNS_DESC",),
    config: StudyConfig = DEFAULT_CONFIG,
    unit: str = "GEOID",
    period: str = "year",
) -> DataFrame:
    """Joint test per group that every pre-treatment event-study coefficient
    (event times below 0 other than the reference period) is zero, with the
    tract-clustered covariance of the second stage: Wald statistic, F
    statistic on (terms, tracts - 1) degrees of freedom and its p-value.
    A small p-value flags diverging trends before planting."""
    from sylvan.operators.regression import clustered_wald

    by = list(by)
    _, x, bins, names = _second_stage_design(panel, outcome, by, config, unit, period)
    tested = [i for i, b in enumerate(bins) if b < 0]
    return clustered_wald(x, "resid", names, by, unit, tested)
