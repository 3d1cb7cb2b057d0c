"""Matched controls: the untreated unit most like each treated one."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.balance import FEATURES
from sylvan.session import cut_lineage

_ROWS_AT_ONCE = 256  # treated units compared with a block of controls in one step


def standardised(units: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``units`` with the array ``z``: each variable less its mean, over its
    sample deviation; 0 for a variable that does not vary."""
    moments = units.agg(*[
        F.struct(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"), (F.min(v) < F.max(v)).alias("varies")).alias(v)
        for v in variables
    ]).first()
    z = [
        (F.col(v) - F.lit(moments[v].mean)) / F.lit(moments[v].sd) if moments[v].varies and moments[v].sd else F.lit(0.0)
        for v in variables
    ]
    return units.withColumn("z", F.array(*z))


def _closest(treated: pd.DataFrame, controls: pd.DataFrame) -> pd.DataFrame:
    """The closest of ``controls`` for each of ``treated``; ties to the least id."""
    if treated.empty or controls.empty:
        return pd.DataFrame({"GEOID": pd.Series(dtype=str), "distance": pd.Series(dtype=float), "control_GEOID": pd.Series(dtype=str)})
    controls = controls.sort_values("GEOID")
    b, found = np.stack(controls["z"].to_numpy()), []
    for start in range(0, len(treated), _ROWS_AT_ONCE):
        a = np.stack(treated["z"].iloc[start : start + _ROWS_AT_ONCE].to_numpy())
        squares = ((a[:, None] - b) ** 2).sum(axis=2)
        best = squares.argmin(axis=1)
        found.append((np.sqrt(squares[np.arange(len(a)), best]), best))
    distance, best = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({
        "GEOID": treated["GEOID"].to_numpy(), "distance": distance, "control_GEOID": controls["GEOID"].to_numpy()[best]
    })


def matched_controls(units: DataFrame, variables: Sequence[str] = FEATURES, block: int = 4096) -> DataFrame:
    """For every treated unit the never-treated one at the least Euclidean
    distance of standardised ``variables`` (on a tie the least id).

    ``units`` has GEOID, ever_treated and the variables; those that lack one
    take no part.  Treated units and controls meet in blocks of about
    ``block`` rows, so no task holds more than two blocks.
    """
    whole = cut_lineage(units.na.drop(subset=list(variables)))
    sizes = dict(whole.groupBy("ever_treated").count().collect())  # two arms
    blocks = {arm: 1 + sizes.get(arm, 0) // block for arm in (0, 1)}

    def side(arm: int, own: str, other: str) -> DataFrame:
        return standardised(whole, variables).filter(F.col("ever_treated") == arm).select(
            "GEOID", "z", F.pmod(F.xxhash64("GEOID"), F.lit(blocks[arm])).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - arm] - 1)).cast("array<long>")).alias(other),
        )

    treated, controls = side(1, "t", "c"), side(0, "c", "t")
    best = treated.groupBy("t", "c").cogroup(controls.groupBy("t", "c")).applyInPandas(
        _closest, "GEOID string, distance double, control_GEOID string"
    )
    return best.groupBy("GEOID").agg(F.min(F.struct("distance", "control_GEOID")).alias("best")).select(
        "GEOID", "best.control_GEOID", "best.distance"
    )
