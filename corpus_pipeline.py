"""From raw documents to packed training sequences.

Five stages, each written to the shared work folder before the next one reads
it: documents of low quality go, of exact copies and of near copies one stays,
sources are mixed to their target weights, and the rest is packed into
sequences of 1,024 tokens.  A stage is a function of ``(spark, docs,
data_dir)``; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import exact_dedup, mixing, packing, quality, simhash
from sylvan.llm.common import read, store
from sylvan.llm.queries import ACCEPTED_QUALITY, training_labels


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = quality.learn(docs, training_labels(spark, data_dir))
    scored = quality.with_scores(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")), model)
    return scored.filter(F.col("score") >= ACCEPTED_QUALITY).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return simhash.drop_near_copies(docs, words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces placed in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
