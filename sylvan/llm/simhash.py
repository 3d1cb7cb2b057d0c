"""Near copies by SimHash fingerprints, found through Golay-code keys.

A fingerprint of 64 bits is cut into three segments.  If two fingerprints
differ in at most four bits, some pair of segments differs in at most two.
The perfect (23, 12) Golay code puts every segment within three bits of
exactly one codeword.  The keys of a pair of segments are the codewords of the
pair itself and of the pair with any one bit flipped: two pairs that differ in
at most two bits have a vector between them that is one flip from each, so
they share a key.

Equal fingerprints are combined first.  Fingerprints that share a key are
compared bit by bit; a key's linked fingerprints are reported as a tree, not
as all pairs, which joins the same components.  Components are then found over
all keys' trees.

Defined cases: a text without words, null included, has fingerprint 0 and is
linked like any other; texts of fewer words than a shingle have one shingle;
a null id takes no part in naming a component; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store
from sylvan.llm.components import connected_components

MAX_DISTANCE = 4  # largest distance that the three segments cover
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS = ((0, 1), (0, 2), (1, 2))

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the Golay code


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, with A-Z in lower case."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = np.array([digest(s, seed) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _remainders() -> np.ndarray:
    """Remainder of x^i for i below 23, modulo the generator."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    return np.array(out)


def codeword_table() -> np.ndarray:
    """Number of the nearest Golay codeword for each of the 2**23 vectors."""
    remainder = np.zeros(1, np.int32)
    for r in _remainders():
        remainder = np.concatenate([remainder, remainder ^ r]).astype(np.int32)
    error = np.zeros(1 << 11, np.int32)  # the one error of at most 3 bits for each remainder
    bits = 1 << np.arange(23)
    for a in [0, *bits]:
        for b in [0, *bits]:
            errors = a | b | np.array([0, *bits])
            error[remainder[errors]] = errors
    vectors = np.arange(1 << 23, dtype=np.int32)
    return ((vectors ^ error[remainder]) >> 11).astype(np.int16)  # twelve neighbouring bits name a codeword


def golay_keys(prints: np.ndarray, nearest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position in ``prints``) of every key, each once."""
    own, near = [], []
    for first, width in SEGMENTS:
        part = ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(nearest[part].astype(np.int64))
        near.append(nearest[part[:, None] ^ (1 << np.arange(width))].astype(np.int64))
    keys, at = [], []
    for number, (a, b) in enumerate(PAIRS):
        both = np.concatenate([
            (own[a] << 12 | own[b])[:, None], own[a][:, None] << 12 | near[b], near[a] << 12 | own[b][:, None]
        ], axis=1)
        both.sort(axis=1)
        new = np.ones(both.shape, bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        keys.append(both[new] | number << 24)
        at.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(at)


def linked_tree(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that join those of ``prints`` which chains of links connect."""
    edges, rest = [], prints
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                reached.extend(rest[near])
                edges.extend((root, x) for x in rest[near])
                rest = rest[~near]
    return edges


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links within runs of equal ``keys``."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    sizes = np.diff(starts)
    out = []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, min(16, int(sizes.max(initial=0)))):
        a, b = prints[:-step], prints[step:]
        near = (keys[:-step] == keys[step:]) & small[step:] & (np.bitwise_count(a ^ b) <= distance)
        out.append(np.stack([a[near], b[near]], axis=1))
    for i in np.flatnonzero(sizes > 16):
        if tree := linked_tree(prints[starts[i] : starts[i + 1]], distance):
            out.append(np.array(tree, np.uint64))
    return np.concatenate(out) if out else np.empty((0, 2), np.uint64)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints ``print`` (long) that differ
    in at most ``distance`` bits, enough to connect all that are linked."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"distances above {MAX_DISTANCE} are not covered")

    def keys(batches):
        nearest = codeword_table()
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(found, 1 + len(found) // 4096):
                key, at = golay_keys(part, nearest)
                yield pa.record_batch([pa.array(key.astype(np.int32)), pa.array(part[at].view(np.int64))], names=["key", "print"])

    def links(batches):
        held_keys, held = np.empty(0, np.int32), np.empty(0, np.uint64)

        def batch(edges):
            return pa.record_batch([pa.array(np.ascontiguousarray(edges[:, i]).view(np.int64)) for i in (0, 1)], names=["u", "v"])

        for part in batches:
            held_keys = np.concatenate([held_keys, part.column(0).to_numpy()])
            held = np.concatenate([held, part.column(1).to_numpy().view(np.uint64)])
            if not len(held_keys):
                continue
            last = int(np.searchsorted(held_keys, held_keys[-1]))  # the last key may go on in the next batch
            yield batch(_links(held_keys[:last], held[:last], distance))
            held_keys, held = held_keys[last:], held[last:]
        yield batch(_links(held_keys, held, distance))

    return (
        prints.select("print").mapInArrow(keys, "key int, print long")
        .repartition("key").sortWithinPartitions("key", "print")
        .mapInArrow(links, "u long, v long")
    )


def near_copies(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint of every document and its component: id, fingerprint (16
    hexadecimal digits) and component_id, the smallest id that links reach."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in text], np.uint64).view(np.int64))

    marked = store(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("print")), "fingerprints")
    distinct = store(marked.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance))
    named = distinct.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.select("print", "root").join(lowest, "root").select("print", "component_id")
    return marked.join(components, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: the smallest id of each component, and
    rows without an id."""
    found = near_copies(docs, words, distance, id_col, text_col)
    return docs.join(found.filter(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti")
