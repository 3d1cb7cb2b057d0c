"""Exact copies of documents, through an extendible-hash index on shared files.

Every text gets a 64-bit key.  A directory over the leading key bits assigns
keys to buckets: it doubles its depth wherever a bucket would hold more than
``capacity`` different keys.  Texts are sent to their bucket, where those of one
key form a group only if the whole normalised texts are equal; different texts
of one key are chained behind it, told apart by their SHA-256.  The finished
index is written to the shared work folder, one owner task per bucket, and
every document is looked up in its bucket.

Copies are combined before every shuffle, so a text that makes up a third of
the corpus costs one entry per task.  All work is in DataFrame functions.

Defined cases: a null text counts as empty; a row without an id always stays,
and names the largest id of its group; rows that share id and text stay or go
together; a text that shares its id with another text is judged by itself; very
long texts are compared whole; an empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import lower_ascii, store


def _normal(text: str | Column) -> Column:
    return lower_ascii(F.coalesce(text, F.lit("")))


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def directory(entries: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Bucket of every prefix of ``max_depth`` key bits that occurs.

    A bucket is the shortest prefix with at most ``capacity`` entries, or the
    full prefix.  The table has at most 2**max_depth rows.  Returns prefix,
    depth and bucket (the bucket's first full prefix).
    """
    full = entries.groupBy(_prefix(max_depth).alias("prefix")).agg(F.count("*").alias("n"))
    nested = full.select(
        "prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    ).withColumn("bits", F.expr(f"shiftright(prefix, {max_depth} - depth)"))
    fits = nested.groupBy("depth", "bits").agg(F.sum("n").alias("held")).filter(
        (F.col("held") <= capacity) | (F.col("depth") == max_depth)
    )
    return (
        nested.join(fits, ["depth", "bits"])
        .groupBy("prefix")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(shiftright(prefix, {max_depth} - depth), {max_depth} - depth)"))
    )


def _bucketed(rows: DataFrame, owners: DataFrame, max_depth: int) -> DataFrame:
    """``rows`` (key, ...) with the bucket that the directory names for their key."""
    return rows.withColumn("prefix", _prefix(max_depth)).join(F.broadcast(owners), "prefix", "left").drop("prefix", "depth")


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1_000_000,
    max_depth: int = 14,
) -> tuple[DataFrame, DataFrame]:
    """Index the texts of ``docs``.

    Returns the keyed documents (bucket, key, sha, id) and the index (bucket,
    key, sha, keep_id, group_size), one row per distinct normalised text.
    """
    text = _normal(text_col)
    keyed = store(
        docs.select(
            F.xxhash64(text).alias("key"), F.unhex(F.sha2(text, 256)).alias("sha"), F.col(id_col).alias("id")
        ),
        "exact-keys",
    )
    owners = store(directory(keyed.select("key").distinct(), capacity, max_depth), "exact-directory")
    entries = _bucketed(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("whole")), owners, max_depth)
    # Inside a bucket, texts whose keys meet are one group only if all their bytes agree.
    groups = entries.groupBy("bucket", "key", "whole").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    index = (
        groups.select("bucket", "key", F.unhex(F.sha2("whole", 256)).alias("sha"), "keep_id", "group_size")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
    )
    return _bucketed(keyed, owners, max_depth), store(index, "exact-index")


def _looked_up(docs: DataFrame, id_col: str, text_col: str, **index_options) -> DataFrame:
    keyed, index = build_index(docs, id_col, text_col, **index_options)
    return keyed.join(index, ["bucket", "key", "sha"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **index_options) -> DataFrame:
    """The copy group of every document: id, keep_id (the largest id of the
    group), group_size, kept, and the SHA-256 of the normalised text."""
    return _looked_up(docs, id_col, text_col, **index_options).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").isNull() | (F.col("id") == F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **index_options) -> DataFrame:
    """The rows of ``docs`` that stay: of equal texts, those with the largest id."""
    gone = _looked_up(docs, id_col, text_col, **index_options).filter("id <> keep_id").select(
        F.col("id").alias("gone_id"), F.col("key").alias("gone_key")
    )
    same = (docs[id_col] == gone["gone_id"]) & (F.xxhash64(_normal(docs[text_col])) == gone["gone_key"])
    return docs.join(gone, same, "left_anti")
