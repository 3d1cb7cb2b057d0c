"""Spark queries against their DuckDB reference SQL over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from sylvan.plans import oracles
from sylvan.plans import queries as Q

TABLES = ["tracts", "complaints", "plantings", "acs_batch1", "acs_batch2"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    cols, want = duck(folder, oracles.all_sql()[name])
    got_df = getattr(Q, name)(spark, folder)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert Counter(_norm(list(r)) for r in got) == Counter(_norm(list(r)) for r in want)
