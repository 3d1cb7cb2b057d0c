"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position.  A source whose target is r
times its size takes each document floor(r) times, and once more the documents
up to a position threshold that spends the rest of its budget.  The threshold
comes from a histogram of sizes by position bucket; only the bucket in which
the budget runs out is looked at document by document.  Of the document there,
the first words are taken that the budget still holds, so a source meets its
target to the word, however few or long its documents are.  No step sorts the
documents, and the decision is a plain filter on position.  All work is in
DataFrame functions.

Defined cases: a null text has size 0; a document without words is never
taken; a null source is a source of its own, last in order; documents that
share an id share a position, and where the budget runs out among them each
gives the same share of its words, rounded down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.common import store, word_count

POSITION_BITS = 48
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def position(id_col: str, seed: int) -> Column:
    """Fixed pseudo-random position of a document in its source."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 64 - POSITION_BITS)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target of every source: ``share`` of all sizes, divided by weight.

    Sources in code-point order (null last) take the weights in turn.  A
    target stops at ``most`` times its source's size; the excess goes to the
    others by weight until none is above.  ``sizes`` has source and size;
    returns one row per source: source, docs, source_size, target.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn(
        "fills_at", F.col("cap") / F.col("weight")
    )
    # Raise a common level: sources fill up in the order of cap / weight.
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "source", "level"))).over(everything)
    return levelled.withColumn("final", open_level["level"]).select(
        "source",
        "docs",
        "source_size",
        F.when(F.col("final").isNull() | (F.col("level") > F.col("fills_at")), F.col("cap"))
        .otherwise(F.least("cap", F.col("final") * F.col("weight")))
        .alias("target"),
    )


def mix_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The decision of every source: ``copies`` of each document, once more
    those placed before ``stop``, and of the ``held`` words placed at ``stop``
    the number ``rest``."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = store(
        targets.withColumn("copies", copies.cast("long")).select(
            "*",
            # About as many buckets as documents in each.
            F.ceil(F.log2(F.col("docs") + 1) / 2).cast("int").alias("bucket_bits"),
            F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long").alias("left"),
        ),
        "mix-budgets",
    )
    placed = (
        sizes.filter("size > 0")
        .join(budgets.select(F.col("source").alias("s"), "left", "bucket_bits"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "size", "place", "left", F.expr(f"shiftright(place, {POSITION_BITS} - bucket_bits)").alias("bucket"))
    )
    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        placed.groupBy("source", "left", "bucket").agg(F.sum("size").alias("held"))
        .withColumn("spent", F.coalesce(F.sum("held").over(earlier.orderBy("bucket")), F.lit(0)))
        .filter("spent <= left and spent + held > left")
        .select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge"), "spent")
    )
    stops = (
        placed.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bucket") == F.col("edge")))
        .groupBy("source", "left", "spent", "place").agg(F.sum("size").alias("held"))
        .withColumn("rest", F.expr("left - spent") - F.coalesce(F.sum("held").over(earlier.orderBy("place")), F.lit(0)))
        .filter("rest >= 0 and rest < held")
        .select(F.col("source").alias("c"), F.col("place").alias("stop"), "rest", "held")
    )
    plan = budgets.join(stops, F.col("source").eqNullSafe(F.col("c")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("stop", F.lit(1 << POSITION_BITS)).alias("stop"), "rest", "held"
    )
    return store(plan, "mix-plan")


def _once_more() -> Column:
    """Words taken of a document besides its source's whole copies."""
    part = F.expr("size * rest div held")
    return F.when(F.col("place") < F.col("stop"), F.col("size")).when(F.col("place") == F.col("stop"), part).otherwise(0)


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), count.cast("int")), "")


def mix_sizes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **targets
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents (id, source, size, place) and the sources' plan."""
    sizes = store(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            position(id_col, seed).alias("place"),
        ),
        "mix-sizes",
    )
    return sizes, mix_plan(sizes, source_targets(sizes, **targets))


def mixed_amounts(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """What the mix takes of every document: id, size, source_size, target (of
    its source) and taken, in words with repeats counted."""
    sizes, plan = mix_sizes(docs, id_col, **options)
    return sizes.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("copies") + _once_more()).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **targets
) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it.
    A row taken in part has the first words of its text."""
    _, plan = mix_sizes(docs, id_col, text_col, source_col, seed, **targets)
    row = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("of"), word_count(F.col(text_col)).alias("size"),
        position(id_col, seed).alias("place"),
    )
    amounts = F.concat(F.array_repeat("size", F.col("copies").cast("int")), F.array(_once_more()))
    taken = row.join(plan.drop("source_size", "target"), F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", F.explode(amounts).alias("words")
    ).filter("words > 0")
    text = F.col("row")[text_col]
    cut = F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text)
    return taken.select(F.col("row").withField(text_col, cut).alias("row")).select("row.*")
