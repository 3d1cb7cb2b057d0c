"""Phrases whose words occur together more often than apart.

A phrase is two to four consecutive words of one piece of text; pieces end at
punctuation and line breaks.  Only phrases with at least ``least`` occurrences
in a language count, and their number is small beside that of all phrases:

* Every task summarises the phrases of its texts by key, split into hash
  partitions.  A partition's summaries are merged as Misra-Gries summaries
  whose capacity exceeds the partition's mass divided by ``least``, so a phrase
  that occurs ``least`` times cannot get lost, whatever else there is.  Words
  and pairs come first; longer phrases are summarised only where all pairs
  inside them survived.
* The surviving keys are marked in a bitmap of fixed size.  A second reading of
  the texts counts the marked phrases exactly, by their words.  Keys only
  choose what is counted, so they can be short: two phrases with one key cost
  a count that is dropped later.

Defined cases: a null text is empty and a null language is ``und``; an empty
table gives an empty result; repeated rows count again; ties are settled by
count and then by the phrase in byte order; further columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.common import store, text_slices
from sylvan.llm.words import joined_keys, key_of, mixed, split_words
from sylvan.session import maybe_broadcast

BREAKS = b".,;:!?\n\v\f\r"
WORD = r"[^\x20\x09-\x0D.,;:!?]+"
LONGEST = 4
PARTITION_MASS = 8_000_000  # phrase occurrences summarised in one hash partition
BITMAP_BITS = 27  # a bitmap of surviving keys has 2**27 bits, 16 MB
HELD_PHRASES = 6_000_000  # phrase occurrences that a task summarises at once
KEY_BYTES = 5  # that tell the keys of one partition apart
_SUMMARY = "part int, mass long, keys binary, counts binary"


def _read_words(part: pa.RecordBatch):
    """Words of a batch (lang, text) in lower case, the number of each word's
    language, the languages, and the words' keys within their language."""
    langs = part.column(0).dictionary_encode()
    words = split_words([(t or "").encode().lower() for t in part.column(1).to_pylist()], BREAKS, b" \t")
    lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.text]
    names = langs.dictionary.to_pylist()
    keys = mixed(words.keys() + np.array([key_of(n.encode()) for n in names], np.uint64)[lang])
    return words, lang, names, keys


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _phrases(piece: np.ndarray, keys: np.ndarray, lengths, bitmap):
    """(length, first word, key) of the phrases of each length that lie in one
    piece and whose parts are marked in ``bitmap``."""
    for length in lengths:
        found = joined_keys(keys, length)
        whole = piece[: len(found)] == piece[length - 1 :] if len(found) else np.zeros(0, bool)
        if bitmap is not None and length > 2:
            pairs = _marked(bitmap, joined_keys(keys, 2))
            for i in range(length - 1):
                whole &= pairs[i : i + len(found)]
        at = np.flatnonzero(whole)
        yield length, at, found[at]


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def packed(keys: np.ndarray, bits: int) -> bytes:
    """The KEY_BYTES bytes of every key behind its first ``bits`` bits, which
    name its partition."""
    return np.ascontiguousarray((keys << np.uint64(bits)).view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES :]).tobytes()


def unpacked(raw: bytes, bits: int, part: int) -> np.ndarray:
    """The keys that were packed, with zeros for the bits that were left out."""
    out = np.zeros((len(raw) // KEY_BYTES, 8), np.uint8)
    out[:, 8 - KEY_BYTES :] = np.frombuffer(raw, np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel() >> np.uint64(bits) | np.uint64(part << 64 - bits)


class FrequentKeys:
    """A Misra-Gries summary of at most ``capacity`` counters.

    Every count is at most ``lost`` too low, and ``lost`` stays at or below the
    summarised mass divided by ``capacity`` + 1.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = merge_counts(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.counts) - self.capacity
        if over > 0:
            step = int(np.partition(self.counts, over - 1)[over - 1])  # the largest count without a place
            stay = self.counts > step
            self.keys, self.counts, self.lost = self.keys[stay], self.counts[stay] - step, self.lost + step

    def at_least(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.lost >= least]


def surviving_keys(rows: DataFrame, lengths: tuple[int, ...], least: int, mass: int, bitmap=None) -> DataFrame:
    """Keys of the phrases of ``rows`` (lang, text) that may occur ``least``
    times, and a few others.  ``mass`` is about the number of phrases."""
    bits = max(6, math.ceil(math.log2(max(mass, 1) / PARTITION_MASS)))

    def summarise(batches):
        marks = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        held, waiting = [], 0
        for part in text_slices(batches, 1, 2 << 20):
            words, _, _, keys = _read_words(part)
            held += [k for _, _, k in _phrases(words.piece, keys, lengths, marks)]
            waiting += sum(map(len, held[-len(lengths) :]))
            if waiting > HELD_PHRASES:
                yield from summary_rows(held)
                held, waiting = [], 0
        if waiting:
            yield from summary_rows(held)

    def summary_rows(held):
        found = np.concatenate(held)
        held.clear()
        found.sort()
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        counts, found = np.diff(np.append(first, len(found))).astype("<u4"), found[first]
        parts = (found >> np.uint64(64 - bits)).astype(np.int32)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [len(parts)]])
        spans = list(zip(cuts[:-1], cuts[1:]))
        for some in range(0, len(spans), 64):
            held = spans[some : some + 64]
            out = [(int(parts[a]), int(counts[a:b].sum()), None, None) for a, b in held]
            out += [(int(parts[a]), None, packed(found[a:b], bits), counts[a:b].tobytes()) for a, b in held]
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["part", "mass", "keys", "counts"])

    def merge(batches):
        """Rows of one partition come together, those with a mass first."""
        part, total, summary, held, waiting = None, 0, None, [], 0

        def settle():
            if held:
                summary.merge(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
                held.clear()

        def finish():
            settle()
            return pa.record_batch([pa.array(summary.at_least(least).view(np.int64))], names=["key"])

        for batch in batches:
            for row_part, mass, keys, counts in zip(*(c for c in batch.columns)):
                if row_part.as_py() != part:
                    if summary:
                        yield finish()
                    part, total, summary, waiting = row_part.as_py(), 0, None, 0
                if mass.is_valid:
                    total += mass.as_py()
                    continue
                summary = summary or FrequentKeys(total // least + 1)
                held.append((unpacked(keys.as_buffer(), bits, part), np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)))
                waiting += len(held[-1][0])
                if waiting > 2_000_000:
                    settle()
                    waiting = 0
        if summary:
            yield finish()

    return (
        rows.mapInArrow(summarise, _SUMMARY)
        .repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
        .mapInArrow(merge, "key long")
    )


def key_bitmap(keys: DataFrame):
    """Broadcast bitmap with the bit of every key's leading bits set.  It has
    2**BITMAP_BITS bits however many keys there are."""
    at = F.shiftrightunsigned("key", 64 - BITMAP_BITS) + 1
    blocks = (
        keys.select(F.bitmap_bucket_number(at).alias("block"), F.bitmap_bit_position(at).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    out = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for block, bits in blocks.collect():  # at most 2**BITMAP_BITS bits in all
        first = (block - 1) * len(bits)
        out[first : first + len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(out.tobytes())


def exact_counts(rows: DataFrame, bitmaps: list, least: int) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of one to LONGEST words with at
    least ``least`` occurrences.  ``bitmaps`` mark phrases to count: the first
    one those of up to two words, the second one longer ones."""

    def count(batches):
        short, long = (np.frombuffer(b.value, np.uint8) for b in bitmaps)
        for part in text_slices(batches, 1, 4 << 20):
            words, lang, names, keys = _read_words(part)
            # A phrase is named by the number of its first words and its last word, so equal names are equal words.
            name = words.number * len(names) + lang
            at = np.arange(len(name))
            for length in range(1, LONGEST + 1):
                if length > 1:
                    inside = at + length - 1 < len(words.piece)
                    at, name = at[inside], name[inside]
                    inside = words.piece[at] == words.piece[at + length - 1]
                    at, name = at[inside], name[inside]
                    name = name * len(words.distinct) + words.number[at + length - 1]
                hit = _marked(short if length < 3 else long, joined_keys(keys, length)[at])
                at, name = at[hit], name[hit]
                if not len(at):
                    break
                coded = pa.array(name).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                name = coded
                counts = np.bincount(coded)
                example = np.empty(len(counts), np.int64)
                example[coded] = at
                spoken = [words.distinct.take(pa.array(words.number[example + i])) for i in range(length)]
                phrase = pc.binary_join_element_wise(*spoken, pa.scalar(b" ", pa.binary())) if length > 1 else spoken[0]
                for a in range(0, len(counts), 50_000):
                    b = min(a + 50_000, len(counts))
                    yield pa.record_batch([
                        pa.array(names).take(pa.array(lang[example[a:b]])), phrase[a:b].cast(pa.string()),
                        pa.array(np.full(b - a, length, np.int32)), pa.array(counts[a:b].astype(np.int64)),
                    ], names=["lang", "phrase", "words", "n"])

    found = rows.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)



def scored_phrases(counts: DataFrame, cover_percent: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two words or more in
    ``counts``, without those that a longer phrase mostly explains."""
    size = counts.count() * 80
    cuts = counts.filter("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    # substring_index takes a whole number of words from either end.
    halves = cuts.select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.explode(F.array(
            F.struct(F.lit(True).alias("left"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
            F.struct(F.lit(False).alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("part")),
        )).alias("half"),
    ).select("lang", "phrase", "a", "k", "half.*")
    parts = maybe_broadcast(counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")), size, 64 << 20)
    score = F.expr("CAST(2000000 AS DECIMAL(20,0)) * a div (CAST(l AS DECIMAL(20,0)) + r)")
    scored = (
        halves.join(parts, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("part_n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("part_n"))).alias("r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # Every part of two words or more of a longer phrase, with that phrase's count.
    inner = counts.filter("words > 2").select(
        "lang", F.col("n").alias("longer"),
        F.explode(F.expr("""
            flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
                i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"CAST(100 AS DECIMAL(20,0)) * longer >= CAST({cover_percent} AS DECIMAL(20,0)) * a")
    return scored.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).drop("longer")


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of every language with their rank.  Each
    language is ranked in 64 shares first, so no task sorts a whole one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("place", F.row_number().over(shares)).filter(F.col("place") <= most).drop("place")
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= most)


def collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The best phrases of every language.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts at the cut that scores lowest), n (words of the language) and score,
    the share 2a / (l + r) in millionths.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    totals = rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n"))
    totals = store(totals, "language-words")
    mass = 2 * (totals.agg(F.sum("n")).first()[0] or 0)
    short = key_bitmap(surviving_keys(rows, (1, 2), least, mass))
    long = key_bitmap(surviving_keys(rows, (3, 4), least, mass, short))
    counts = store(exact_counts(rows, [short, long], least), "phrase-counts")
    best = best_phrases(scored_phrases(counts), most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
