"""Exact top-k search by inner product, with bounds that spare most products.

Vectors are grouped into shells of similar length.  A bounded set of the
longest vectors gives every query a first threshold, and a query visits only
shells whose length can still reach it (Cauchy-Schwarz).  Inside a shell,
vectors are taken by descending length in blocks.  All vectors are rotated to
the principal axes of the table, so the first few coordinates carry most of a
product; the rest is bounded by the lengths of the remaining coordinates, and
the exact integer product is computed only where that bound reaches the
query's current k-th score.

Queries and vectors meet in blocks of bounded size, whatever the table's size.
Blocks hold queries that need vectors of similar length, and a vector goes only
to the blocks it can reach.

Defined cases: vectors that are null, or hold null or non-finite components,
take no part, nor do rows without an id; shorter vectors are filled up with
zeros; equal scores go to the smaller id; rows that share an id are separate
candidates, but never for a query of that id; further columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sylvan.llm.common import store

LEADING = 16  # coordinates summed before the bound is applied
BLOCK = 512  # vectors handled at once inside a task


def quantise(vector: str, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null for unusable vectors."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal matrix of the table's principal axes, strongest first.  Only
    size * size sums reach the driver."""

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for row in np.array_split(np.array(batch.column(0).to_pylist(), float).reshape(-1, size), 1 + batch.num_rows // 4096):
                total += row.T @ row
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = vectors.select("v").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(size * size)
    for cell, value in sums.collect():
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def _best(k: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions of the k best: highest score, then smallest id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, axes: np.ndarray, k: int) -> pd.DataFrame:
    """Best k of ``vectors`` for each of ``queries`` that reach its ``floor``."""
    vectors = vectors.sort_values("norm", ascending=False, kind="stable")
    ids, v = vectors["vec_id"].to_numpy(), np.stack(vectors["v"].to_numpy()).astype(np.int64)
    query_ids, q = queries["vec_id"].to_numpy(), np.stack(queries["v"].to_numpy()).astype(np.int64)
    floor = queries["floor"].to_numpy(float).copy()
    turned_v, turned_q = v @ axes, q @ axes
    rest_v, rest_q = (np.linalg.norm(t[:, LEADING:], axis=1) for t in (turned_v, turned_q))
    norm_v, norm_q = (np.linalg.norm(t, axis=1) for t in (turned_v, turned_q))
    found_ids = [np.empty(0, np.int64)] * len(q)
    found = [np.empty(0, np.int64)] * len(q)
    for a in range(0, len(v), BLOCK):
        part = slice(a, a + BLOCK)
        open_q = np.flatnonzero(norm_q * norm_v[a] * (1 + 1e-9) + 1 >= floor)  # no later vector is longer
        if not len(open_q):
            break
        bound = turned_q[open_q, :LEADING] @ turned_v[part, :LEADING].T + np.outer(rest_q[open_q], rest_v[part])
        reaches = bound * (1 + np.sign(bound) * 1e-9) + 1 >= floor[open_q, None]  # room for rounding
        for row in np.flatnonzero(reaches.any(axis=1)):
            i = open_q[row]
            at = a + np.flatnonzero(reaches[row])
            at = at[ids[at] != query_ids[i]]
            scores = np.concatenate([found[i], v[at] @ q[i]])
            names = np.concatenate([found_ids[i], ids[at]])
            best = _best(k, scores, names)
            found[i], found_ids[i] = scores[best], names[best]
            if len(best) == k:
                floor[i] = max(floor[i], found[i][-1])
    return pd.DataFrame({
        "query_id": np.repeat(query_ids, [len(f) for f in found]),
        "vec_id": np.concatenate([*found_ids, np.empty(0, np.int64)]),
        "score": np.concatenate([*found, np.empty(0, np.int64)]),
    })


def top_inner_products(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    longest: int = 1024,
    block_vectors: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """The k highest integer inner products of every query row with all other
    rows: query_id, rank (from 1), vec_id, score."""
    plain = table.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("query"), quantise(vector_col).alias("v"))
    plain = store(plain.filter("v is not null and vec_id is not null"), "search-vectors")
    size = max(plain.agg(F.max(F.size("v"))).first()[0] or 1, LEADING + 1)
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = plain.select("vec_id", "query", filled.alias("v"), F.sqrt(square).alias("norm"))
    axes = principal_axes(vectors, size)

    first = vectors.orderBy(F.desc("norm"), "vec_id").limit(longest).select("vec_id", "v").collect()  # bounded
    first_ids, first_v = np.array([r[0] for r in first]), np.array([r[1] for r in first], np.int64).reshape(-1, size)

    def floors(batches):
        for rows in batches:
            scores = np.stack(rows["v"].to_numpy()) @ first_v.T if len(rows) else np.empty((0, len(first_v)))
            scores = np.where(rows["vec_id"].to_numpy()[:, None] == first_ids, np.iinfo(np.int64).min, scores)
            enough = len(first_v) > k
            yield rows.assign(floor=np.sort(scores, axis=1)[:, -k].astype(float) if enough else float("-inf"))

    queries = store(
        vectors.filter("query").select("vec_id", "v", "norm").mapInPandas(floors, "vec_id long, v array<long>, norm double, floor double"),
        "search-queries",
    )

    # Shells of lengths within a sixteenth of a power of two, cut into parts of bounded size.
    shell = F.floor(F.log2(F.col("norm") + 1) * 16).cast("int")
    shells = vectors.groupBy(shell.alias("shell")).agg(F.count("*"), F.max("norm")).collect()  # a few hundred lengths
    parts = {s: -(-n // block_vectors) for s, n, _ in shells}
    if not shells:
        shells, parts = [(0, 0, 0.0)], {0: 1}
    parts_of = F.create_map(*[F.lit(x) for s, n in parts.items() for x in (s, n)])
    visits = F.array(*[F.struct(F.lit(s).alias("shell"), F.lit(parts[s]).alias("parts"), F.lit(float(top)).alias("top")) for s, _, top in shells])
    reachable = F.filter(visits, lambda s: s["top"] * F.col("norm") * (1 + 1e-9) + 1 >= F.col("floor"))
    # Queries that need vectors of similar length share blocks, so that a vector is copied only to
    # blocks whose queries it can reach.
    need = F.when(F.col("floor") <= 1, 0.0).otherwise((F.col("floor") - 1) / (F.col("norm") * (1 + 1e-9)))
    reach = F.floor(F.log2(need + 1) * 16).cast("int")
    reaches = queries.groupBy(reach.alias("reach")).agg(F.count("*"), F.min(need)).collect()  # a few hundred lengths
    blocks = [(r, -(-n // block_queries), least) for r, n, least in reaches] or [(0, 1, 0.0)]
    blocks_of = F.create_map(*[F.lit(x) for r, n, _ in blocks for x in (r, n)])
    open_blocks = F.array(*[F.struct(F.lit(r).alias("reach"), F.lit(n).alias("blocks"), F.lit(least * (1 - 1e-9)).alias("least")) for r, n, least in blocks])
    placed_queries = (
        queries.withColumn("reach", reach)
        .withColumn("block", F.pmod(F.hash("vec_id"), blocks_of[F.col("reach")]))
        .withColumn("visit", F.explode(reachable))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("visit.parts") - 1)))
        .select(F.col("visit.shell").alias("shell"), "part", "reach", "block", "vec_id", "v", "floor")
    )
    placed_vectors = (
        vectors.withColumn("shell", shell)
        .withColumn("part", F.pmod(F.hash("vec_id", F.lit(1)), parts_of[F.col("shell")]))
        .withColumn("to", F.explode(F.filter(open_blocks, lambda b: b["least"] <= F.col("norm"))))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("to.blocks") - 1)))
        .select("shell", "part", F.col("to.reach").alias("reach"), "block", "vec_id", "v", "norm")
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(left, right, axes, k)

    keys = ["shell", "part", "reach", "block"]
    found = placed_vectors.groupBy(*keys).cogroup(placed_queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
