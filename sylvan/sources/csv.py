"""CSV with a header: the format the study's tables are exchanged in.

Written with RFC 4180 quoting (a field holding a comma, quote or line feed
is quoted, quotes doubled) and nulls as empty fields; read back by column
name, never by position, with every field as text unless a schema is given.

A quoted text may hold line feeds, so a line need not be a record, and whether
a part of a large file begins inside a quoted text depends on all parts before
it.  Files are still read in parallel.  First every part reports whether it
ends inside a quoted text, for both ways it may begin; following these reports
through a file gives how each part does begin.  Then every part joins its own
lines to records.  A record that crosses parts is put together from its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.session import cut_lineage


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows of ``df`` as CSV part files."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Fields before the last one, then a quoted field without its closing quote.
_LEFT_OPEN = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+')
_CLOSED = re.compile(r'(?:[^"]|"")*+"[^,]*+,?')
# What a piece of text is: a record, or its begin, middle or end in another part of the file.
RECORD, BEGIN, MIDDLE, END = range(4)


def ends_open(line: str, open_before: bool) -> bool:
    """Whether a quoted text is open behind ``line``."""
    if '"' not in line:
        return open_before
    if open_before:
        closed = _CLOSED.match(line)
        if not closed:
            return True
        line = line[closed.end() :]
    return _LEFT_OPEN.fullmatch(line) is not None


def _report(batches):
    """Per part of a file: whether it ends in a quoted text, by how it begins."""
    at, ends = None, None
    row = lambda: pa.record_batch([pa.array([x]) for x in (*at, *ends)], names=["path", "part", "closed", "open"])
    for batch in batches:
        for path, part, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, part) != at:
                if at:
                    yield row()
                at, ends = (path, part), (False, True)
            if value and '"' in value:
                ends = tuple(ends_open(value, e) for e in ends)
    if at:
        yield row()


def _join_lines(rows):
    """(path, part, kind, text) of the records and pieces in lines (path, part,
    value, begins_open) in file order, without the first record of each file."""

    def texts(batches):
        at, held, is_open, first_kind, header = None, [], False, RECORD, False
        for batch in batches:
            out = []
            for path, part, value, begins_open in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, part) != at:
                    if held:
                        out.append((*at, MIDDLE if first_kind == END else BEGIN, "\n".join(held)))
                    if begins_open is None:
                        raise RuntimeError("the parts of the files changed between two reads; set spark.sql.files.minPartitionNum")
                    at, held, is_open, header = (path, part), [], begins_open, part == 0
                    first_kind = END if is_open else RECORD
                value = value or ""
                held.append(value)
                is_open = ends_open(value, is_open)
                if not is_open:
                    text = "\n".join(held) if len(held) > 1 else value
                    if header:
                        header = False
                    elif text.strip("\r") or first_kind == END:
                        out.append((path, part, first_kind, text))
                    held, first_kind = [], RECORD
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["path", "part", "kind", "text"])
        if held:
            last = [(*at, MIDDLE if first_kind == END else BEGIN, "\n".join(held))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*last), types)], names=["path", "part", "kind", "text"])

    types = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    return rows.mapInArrow(texts, "path string, part long, kind int, text string")


def join_pieces(pieces: DataFrame, between: str) -> DataFrame:
    """(path, record) of the records that cross the parts of a file, from their
    pieces (path, part, kind, text)."""
    # In a part, the end of an earlier record comes before the begin of the next.
    in_order = Window.partitionBy("path").orderBy("part", F.desc("kind"))
    return (
        pieces.withColumn("number", F.sum((F.col("kind") == BEGIN).cast("int")).over(in_order))
        .groupBy("path", "number").agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("held"))
        .select("path", F.array_join("held.text", between).alias("record"))
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (``record``), without the headers."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value"
    )
    reports = lines.mapInArrow(_report, "path string, part long, closed boolean, open boolean")
    # One row for each part of a file, so a list holds a file's size over the part size.
    begins = reports.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("part", "closed", "open"))).alias("parts")).select(
        "path",
        F.explode(F.expr("""
            aggregate(parts, struct(false AS now, CAST(array() AS array<struct<part:bigint,begins_open:boolean>>) AS seen),
                (a, p) -> struct(if(a.now, p.open, p.closed) AS now,
                                 concat(a.seen, array(struct(p.part AS part, a.now AS begins_open))) AS seen),
                a -> a.seen)""")).alias("found"),
    ).select("path", "found.*")
    begins = cut_lineage(begins)
    # The join must keep the lines in order, so the parts are sent to them: some 100 bytes for each part of a file.
    whole = _join_lines(lines.join(F.broadcast(begins), ["path", "part"], "left"))
    records = whole.filter(F.col("kind") == RECORD).select(F.col("text").alias("record"))

    broken = begins.withColumn("next_open", F.lead("begins_open").over(Window.partitionBy("path").orderBy("part")))
    broken = cut_lineage(broken.filter("begins_open or next_open").drop("next_open"))
    if broken.isEmpty():
        return records
    pieces = _join_lines(lines.join(F.broadcast(broken), ["path", "part"])).filter(F.col("kind") != RECORD)
    return records.unionByName(join_pieces(pieces, "\n").select("record"))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read CSV with a header; select ``columns`` by name and, with a schema,
    convert each field with ``try_cast`` so junk becomes null."""
    options = {"quote": '"', "escape": '"', "multiLine": "true"}
    names = spark.read.options(header=True, **options).csv(path).columns  # reads the first record only
    fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    record = F.regexp_replace("record", "\r$", "")
    row = F.from_csv(record, fields, options)
    if schema is not None:
        # Spark copies a plain projection into every term of a later filter, which then parses the record again each time.
        df = csv_records(spark, path).select(F.inline(F.array(row)))
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    df = csv_records(spark, path).select(row.alias("row")).select("row.*")
    if columns is not None:
        return df.select(*columns)
    return df
