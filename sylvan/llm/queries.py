"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, data_dir)``, reads its whole table and returns one
row per document, page, piece or match, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import collocations, exact_dedup, minhash, mixing, packing, quality, search, simhash, spelling, substrings, warc
from sylvan.llm.common import read
from sylvan.session import new_run_dir

ACCEPTED_QUALITY = 0.3  # documents of a lower score count as bad


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group, surviving document and text digest of every document."""
    return exact_dedup.exact_groups(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document so that sources meet their targets."""
    return mixing.mixed_amounts(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report every record read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path).drop("payload")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels (doc_id, label) outside the held-out fifth."""
    return read(spark, data_dir, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out fifth."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, quality.learn(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document, for shingles of
    four words and at most four differing bits."""
    return simhash.near_copies(read(spark, data_dir, "documents"), words=4, distance=4)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more
    that occur anywhere else."""
    cut = substrings.remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, of 30 occurrences or more."""
    return collocations.collocations(read(spark, data_dir, "documents"), least=30, most=2000)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share 85% of their shingles."""
    return minhash.similarity_groups(read(spark, data_dir, "documents"), words=3, percent=85)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual form of every word of seven letters or more, after leaving out a
    letter in one of 31 words, which gives the texts misspellings to find."""
    words = spelling.word_counts(read(spark, data_dir, "documents"), shortest=7, least=2, slips=31)
    return spelling.spelling_variants(words, times=10)
