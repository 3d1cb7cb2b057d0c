"""The objects inside large JSON documents, read in parallel.

A file is cut behind every closing brace, and its parts are read by different
tasks.  Whether a brace counts depends on all text before it: it may stand in a
quoted text, and it may close an object at any depth.  So every part first
reports how many objects it leaves open and whether it ends in a quoted text,
for both ways it may begin.  Following these reports through a file tells how
each part begins, and then every part cuts out its own objects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import cut_lineage
from sylvan.sources.csv import BEGIN, END, MIDDLE, RECORD, join_pieces

_REST_OF_TEXT = re.compile(r'(?:[^"\\]|\\.)*+("?)', re.DOTALL)
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+("?)|\{', re.DOTALL)


def opening_braces(piece: str, in_text: bool) -> tuple[list[int], bool]:
    """Places of the braces in ``piece`` that open an object, and whether a
    quoted text is open behind it."""
    start = 0
    if in_text:
        rest = _REST_OF_TEXT.match(piece)
        if not rest[1]:
            return [], True
        start = rest.end()
    braces, in_text = [], False
    for token in _TOKEN.finditer(piece, start):
        if token[0] == "{":
            braces.append(token.start())
        else:
            in_text = not token[1]
    return braces, in_text


def _report(batches):
    """Per part of a file, for both ways it may begin: objects left open and
    whether it ends in a quoted text."""
    names = ["path", "part", "depth", "in_text", "depth_in_text", "in_text_in_text"]
    row = lambda: pa.record_batch([pa.array([x]) for x in (*at, *ends[0], *ends[1])], names=names)
    at, ends = None, None
    for batch in batches:
        for path, part, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, part) != at:
                if at:
                    yield row()
                at, ends = (path, part), [(0, False), (0, True)]
            for i, (depth, in_text) in enumerate(ends):
                braces, in_text = opening_braces(piece, in_text)
                ends[i] = depth + len(braces) - (not in_text), in_text
    if at:
        yield row()


def _begins(reports: pd.DataFrame) -> pd.DataFrame:
    """How each part of one file begins, from the reports of its parts."""
    depth, in_text, out = 0, False, []
    for r in reports.sort_values("part").itertuples():
        out.append((r.path, r.part, depth, in_text))
        depth += r.depth_in_text if in_text else r.depth
        in_text = r.in_text_in_text if in_text else r.in_text
    return pd.DataFrame(out, columns=["path", "part", "depth", "in_text"])


def _cut_out(batches):
    """(path, part, kind, text) of the objects at depth 2, and of pieces of
    those that cross parts, from rows (path, part, value, depth, in_text)."""
    types = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    at, held, kind, depth, in_text = None, [], RECORD, 0, False
    batch_of = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["path", "part", "kind", "text"])
    open_piece = lambda: (*at, MIDDLE if kind == END else BEGIN, "}".join(held) + "}")
    for batch in batches:
        out = []
        for path, part, piece, part_depth, part_in_text in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, part) != at:
                if held:
                    out.append(open_piece())
                if part_depth is None:
                    raise RuntimeError("the parts of the files changed between two reads; set spark.sql.files.minPartitionNum")
                at, held, depth, in_text = (path, part), [], part_depth, part_in_text
                kind = END if depth > 1 else RECORD
            braces, in_text = opening_braces(piece, in_text)
            if depth > 1:
                held.append(piece)
            elif depth + len(braces) > 1:  # the brace that leads to depth 2 begins an object
                held.append(piece[braces[1 - depth] :])
            depth += len(braces) - (not in_text)
            if held and depth == 1:
                out.append((path, part, kind, "}".join(held) + "}"))
                held, kind = [], RECORD
        if out:
            yield batch_of(out)
    if held:
        yield batch_of([open_piece()])


def inner_objects(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, record): the text of every object that lies directly in the
    outermost object of a JSON file, or in a list there."""
    pieces = spark.read.option("lineSep", "}").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value"
    )
    reports = pieces.mapInArrow(
        _report, "path string, part long, depth long, in_text boolean, depth_in_text long, in_text_in_text boolean"
    )
    # One row for each part of a file: its size over the part size.
    begins = cut_lineage(reports.groupBy("path").applyInPandas(_begins, "path string, part long, depth long, in_text boolean"))
    # The join must keep the pieces in order, so the parts are sent to them: some 100 bytes for each part of a file.
    cut = pieces.join(F.broadcast(begins), ["path", "part"], "left").mapInArrow(_cut_out, "path string, part long, kind int, text string")
    whole = cut.filter(F.col("kind") == RECORD).select("path", F.col("text").alias("record"))
    if begins.filter("depth > 1").isEmpty():
        return whole
    return whole.unionByName(join_pieces(cut.filter(F.col("kind") != RECORD), ""))
