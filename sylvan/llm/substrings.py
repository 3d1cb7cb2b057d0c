"""Removing long passages of words that occur more than once.

A word position starts a repeated window if its next ``length`` words start
anywhere else too, in the same document or another.  This is a node at depth
``length`` of the suffix tree of all texts that has more than one leaf, and
the union of neighbouring windows is a maximal repeat.  The tree is cut there
and built in parts:

* Suffixes are filed under a short run of words within their first ``length``
  words, chosen by content (the run of least hash).  Equal windows choose
  equally, and neighbouring windows mostly share the run, so they travel in one
  row.  A row names the tree nodes at depth ``length`` by 64-bit hashes of
  their paths, made from BLAKE2 digests of the words, not by the words.
* A task first combines what it has read: of equal windows it sends one, so a
  passage in a third of all documents costs a few rows for each task.
* A run with more suffixes than one part may hold, such as a common line in
  ever new surroundings, is extended: its suffixes are filed under the run and
  a share of the paths beyond it.  Prefixes thus vary in length with the text.
* Each part of the tree is small, is read in order of its prefix and yields
  the nodes with more than one leaf.

Defined cases: a null text has no words; texts shorter than a window keep all
words; documents without an id count as places where a window occurs but lose
nothing themselves; rows that share an id lose the same word positions; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store, text_slices
from sylvan.llm.words import mixed, split_words
from sylvan.session import maybe_broadcast

RUN = 8  # words of the run that suffixes are filed under
HELD_WINDOWS = 2_000_000  # windows a task combines at once
PART_WINDOWS = 1_000_000  # windows filed under one prefix
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, from the words' keys: hashes
    of 1, 2, 4, ... words are joined to those of the length asked for."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    join = lambda a, b: mixed(a[: len(b)] * _MULTIPLIER + b)
    out, covered, some, size = None, 0, words, 1
    while True:
        if length & size:
            out = some if out is None else join(out, some[covered:])
            covered += size
        size *= 2
        if size > length:
            return out[: len(words) - length + 1]
        some = join(some, some[size // 2 :])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that ``breaks`` (between neighbours) leaves."""
    starts = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    return starts, np.diff(np.append(starts, len(breaks) + 1))


def _filed(run, owner, at, path):
    """Rows (run, id, start, count, paths) of one task's windows: those known
    to repeat, without paths, and one of each kind to compare elsewhere."""
    order = np.argsort(path, kind="stable")
    same = path[order][1:] == path[order][:-1]
    again = np.zeros(len(path), bool)
    again[order[1:]] = same
    repeated = again.copy()
    repeated[order[:-1]] |= same
    for mask, with_paths in ((repeated, False), (~again, True)):
        r, o, a, p = run[mask], owner[mask], at[mask], path[mask]
        if not len(a):
            continue
        broken = (np.diff(o) != 0) | (np.diff(a) != 1)
        if with_paths:
            broken |= r[1:] != r[:-1]
        starts, counts = _runs(broken)
        yield (r if with_paths else p)[starts], o[starts], a[starts], counts, p if with_paths else None


_ROW = pa.schema([("run", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("count", pa.int64()), ("paths", pa.binary())])


def _file_suffixes(batches, length: int):
    """Rows of _ROW for all windows of the texts (id, text) in ``batches``."""

    def flush():
        run, owner, at, path = (np.concatenate(x) for x in zip(*held))
        ids = pa.chunked_array(names).combine_chunks()
        for r, o, a, n, p in _filed(run, owner, at, path):
            for b in range(0, len(r), 50_000):
                part = slice(b, b + 50_000)
                if p is None:
                    paths = pa.nulls(len(r[part]), pa.binary())
                else:
                    first = int(n[:b].sum())
                    raw = np.ascontiguousarray(p[first : first + int(n[part].sum())])
                    offsets = np.concatenate([[0], np.cumsum(n[part])]) * 8
                    paths = pa.Array.from_buffers(
                        pa.binary(), len(n[part]), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
                    )
                yield pa.record_batch(
                    [pa.array(r[part].view(np.int64)), ids.take(pa.array(o[part])), pa.array(a[part]), pa.array(n[part]), paths], schema=_ROW
                )

    held, names, texts_held, windows = [], [], 0, 0
    for part in text_slices(batches, 1, 2 << 20):
        texts = [(t or "").encode() for t in part.column(1).to_pylist()]
        found = split_words(texts)
        words, owner = found.keys(), found.text
        if len(words) < length:
            continue
        path = run_hashes(words, length)
        run = _least(run_hashes(words, RUN), length - RUN + 1)
        first_word = np.searchsorted(owner, owner)
        own = np.flatnonzero(owner[: len(path)] == owner[length - 1 :])
        held.append((run[own], owner[own] + texts_held, own - first_word[own], path[own]))
        names.append(part.column(0))
        texts_held, windows = texts_held + len(texts), windows + len(own)
        if windows > HELD_WINDOWS:
            yield from flush()
            held, names, texts_held, windows = [], [], 0, 0
    if held:
        yield from flush()


def _repeated_nodes(run: np.ndarray, counts: np.ndarray, paths: bytes) -> np.ndarray:
    """For every window of the rows: whether its path occurs again in its run."""
    path, group = np.frombuffer(paths, np.uint64), np.repeat(run, counts)
    order = np.lexsort((path, group))
    same = (path[order][1:] == path[order][:-1]) & (group[order][1:] == group[order][:-1])
    repeated = np.zeros(len(path), bool)
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated


def _read_parts(batches):
    """Repeated windows (id, start, count) from rows of _ROW in order of run."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])

    def spans(table):
        known = table.filter(table["paths"].is_null())
        yield from known.select(["id", "start", "count"]).to_batches()
        rows = table.filter(table["paths"].is_valid())
        run = rows["run"].to_numpy()
        shared = np.zeros(len(run), bool)
        shared[1:] = run[1:] == run[:-1]
        shared[:-1] |= shared[1:]
        rows = rows.filter(pa.array(shared))
        if not len(rows):
            return
        counts = rows["count"].to_numpy()
        hit = _repeated_nodes(rows["run"].to_numpy(), counts, b"".join(rows["paths"].to_pylist()))
        row = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(rows["start"].to_numpy(), counts)
        row, at = row[hit], at[hit]
        if len(row):
            starts, lengths = _runs((np.diff(row) != 0) | (np.diff(at) != 1))
            ids = rows["id"].combine_chunks().take(pa.array(row[starts]))
            yield pa.record_batch([ids, pa.array(at[starts]), pa.array(lengths)], schema=schema)

    held = _ROW.empty_table()
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(_ROW)])
        if not len(held):
            continue
        run = held["run"].to_numpy()
        last = int(np.searchsorted(run, run[-1]))  # the last run may go on in the next batch
        if last:
            yield from spans(held.slice(0, last))
            held = held.slice(last)
    if len(held):
        yield from spans(held)


def extend_crowded(filed: DataFrame, most: int) -> DataFrame:
    """Rows of _ROW with every run of more than ``most`` windows replaced by
    longer prefixes, one window in a row.  Equal windows stay together.
    ``filed`` is computed twice, which costs less than writing it."""
    runs = filed.filter("paths is not null").groupBy("run").agg(F.sum("count").alias("held")).filter(F.col("held") > most)
    crowded = store(runs.select(F.col("run").alias("crowded"), F.ceil(F.col("held") / most).alias("parts")), "crowded-runs")
    crowded = maybe_broadcast(crowded, 64 * crowded.count())

    def window(i):
        path = F.substring("paths", i * 8 + 1, F.lit(8))
        prefix = F.xxhash64("run", F.pmod(F.xxhash64(path), F.col("parts")))
        return F.struct(prefix.alias("run"), "id", (F.col("start") + i).alias("start"), F.lit(1).cast("long").alias("count"), path.alias("paths"))

    each = F.transform(F.sequence(F.lit(0), F.col("count").cast("int") - 1), window)
    whole = F.array(F.struct("run", "id", "start", "count", "paths"))
    return (
        filed.join(crowded, F.col("run") == F.col("crowded"), "left")
        .select(F.explode(F.when(F.col("parts").isNull(), whole).otherwise(each)).alias("row"))
        .select("row.*")
    )


def repeated_windows(
    docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text", part_windows: int = PART_WINDOWS
) -> DataFrame:
    """(id, start, count): ``count`` windows from word ``start`` on repeat."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    filed = rows.mapInArrow(lambda batches: _file_suffixes(batches, length), "run long, id long, start long, count long, paths binary")
    return (
        extend_crowded(filed, part_windows)
        .repartition("run").sortWithinPartitions("run")
        .mapInArrow(_read_parts, "id long, start long, count long")
    )


def _cut(text: str | None, spans, length: int) -> tuple[int, int, str]:
    """Words, removed words and the kept words of a text, joined by spaces."""
    words = (text or "").encode().split()
    gone = np.zeros(len(words) + 1, np.int64)
    for span in spans or ():
        gone[min(span["start"], len(words))] += 1
        gone[min(span["start"] + span["count"] + length - 1, len(words))] -= 1
    keep = np.cumsum(gone[:-1]) == 0
    kept = [w for w, k in zip(words, keep.tolist()) if k]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(
    docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text", part_windows: int = PART_WINDOWS
) -> DataFrame:
    """Every document without the words of repeated windows: id, n_words,
    n_removed and kept (the other words, joined by one space)."""
    spans = store(
        repeated_windows(docs, length, id_col, text_col, part_windows).filter("id is not null")
        .groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("spans")),  # one document's own
        "repeated-windows",
    )

    def cut(batches):
        for part in text_slices(batches, 1, 2 << 20):
            out = [_cut(t, s, length) for t, s in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            n, removed, kept = zip(*out)
            yield pa.record_batch(
                [part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(spans, "id", "left")
    return rows.select("id", "text", "spans").mapInArrow(cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
