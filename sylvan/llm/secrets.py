"""Finding credentials in text, with a random forest against lookalikes.

Candidates are every value that is assigned (``name = value``, ``name: value``),
follows ``bearer`` or stands as the password in an address, whatever its length
and characters, and every long unbroken run of letters, digits and ``+/_-=``
that holds a digit.  Digests, file names, identifiers and plain words stand in
the same places, so a forest trained on labelled findings judges each candidate
by its length, how usual its letter transitions are, how much of it common
words cover, whether it is part of a path, and the words before it.  Common
words and transitions are learnt from the corpus itself.

Defined cases: a quoted value ends at its closing quote, any other at white
space, a quote or the next assignment, without closing punctuation; a long run
inside a value of further characters is a candidate of its own; a null text has
no candidates; equal candidates at different places are separate findings; a
null id is kept; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store, text_slices

RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
VALUE = re.compile(
    r"""
    ://[^\s/:@"'`]*:(?P<password>[^\s/"'`]+)@
    | (?: [=:](?!//)[=>]*[ \t]* | (?<![A-Za-z0-9])(?i:bearer)[ \t]+ )
      (?: (?P<quote>\\*["'`])(?i:(?:bearer|basic)[ \t]+)?
          (?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\\\n]))++)(?P=quote)
        | \\*["'`]?(?i:(?:bearer|basic)[ \t]+)?
          (?P<bare>(?:(?![&,;][\w.-]*+\\*["'`]?[=:])[^\s"'`])++) )
    """,
    re.VERBOSE,
)
CLOSING = ".,;:)]}>"  # punctuation that ends a sentence or list, not a value
WORDS_BEFORE = 3
WORD_SLOTS = 64  # places that the words before a candidate are hashed to
REACH = 64  # characters of context looked at on either side

LETTERS = "[a-z]{3,}"  # words of the vocabulary, in lower case
LONGEST = 16  # letters of the longest vocabulary word looked for inside a candidate


@dataclass(frozen=True)
class Language:
    """What is usual in a corpus: its common words, and the natural logarithm
    of how often a letter is followed by another."""

    words: frozenset[str]
    follows: dict[str, float]

    def covered(self, value: str) -> float:
        """Share of ``value`` covered by common words, longest first from the left."""
        found = 0
        for run in re.findall(LETTERS, value.lower()):
            a = 0
            while a < len(run) - 2:
                size = next((n for n in range(min(LONGEST, len(run) - a), 2, -1) if run[a : a + n] in self.words), 0)
                found += size
                a += size or 1
        return found / len(value)

    def likeness(self, value: str) -> float:
        """Mean logarithm of the transitions in ``value``; one that no word has counts as -10."""
        low = value.lower()
        return sum(self.follows.get(low[i : i + 2], -10.0) for i in range(len(low) - 1)) / max(len(low) - 1, 1)


def learn_language(docs: DataFrame, text_col: str = "text", most_words: int = 20_000, least: int = 5) -> Language:
    """Count the words of all texts.  The ``most_words`` most frequent ones of at
    least ``least`` occurrences are the vocabulary; transitions come from every
    word of as many occurrences.  Only these and 26 * 26 pairs reach the driver."""
    word = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(rf"\b{LETTERS}\b"), F.lit(0)))
    counts = store(docs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "word-counts")
    common = counts.filter(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(most_words).select("word").collect()
    pair = F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
    pairs = counts.select(pair.alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    after = Counter()
    for p, n in pairs:
        after[p[0]] += n
    return Language(frozenset(r.word for r in common), {p: math.log(n / after[p[0]]) for p, n in pairs})


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def candidate_features(before: str, value: str, after: str, language: Language) -> list[float]:
    """Numbers that describe a candidate in its context."""
    kinds = [_kind(c) for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value)
    shares = [kinds.count(k) / len(value) for k in range(4)]
    hexadecimal = float(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None)
    path = float("/" in value or before[-1:] in ("/", ".", "\\") or after[:1] in ("/", "."))
    slots = [0.0] * WORD_SLOTS
    for word in re.findall(r"[a-z]+", before.lower())[-WORDS_BEFORE:]:
        slots[zlib.crc32(word.encode()) % WORD_SLOTS] = 1.0
    quoted = float(before[-1:] in ("'", '"') and after[:1] == before[-1:])
    assigned = float(re.search(r"[=:]\s*['\"]?$", before) is not None)
    address = float(after[:1] == "@" and re.search(r"://[^\s/]*:$", before) is not None)
    spaces = sum(map(str.isspace, value)) / len(value)
    return [
        float(len(value)), len(set(value)) / len(value), changes, language.likeness(value), language.covered(value), *shares,
        hexadecimal, path, quoted, assigned, address, spaces, *slots,
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``, in order."""
    values = []
    for m in VALUE.finditer(text):
        a, b = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            b = a + len(m[m.lastgroup].rstrip(CLOSING))
        if a < b:
            values.append((a, b))
    starts, spans = [a for a, _ in values], set(values)
    for m in RUN.finditer(text):
        a, b = m.span()
        # A value inside the run stands for itself; what is before it is judged apart.
        i = bisect_right(starts, a)
        if i < len(starts) and starts[i] < b:
            b = starts[i]
        if RUN.fullmatch(text, a, b):
            spans.add((a, b))
    return sorted(spans)


def candidates(docs: DataFrame, language: Language, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate: id, start (character), length, value, features."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, value string, features array<double>"

    def scan(batches):
        for part in text_slices(batches, 1):
            at, found = [], []
            for i, text in enumerate(part.column(1).to_pylist()):
                for a, b in candidate_spans(text or ""):
                    at.append(i)
                    value = text[a:b]
                    found.append((a, b - a, value, candidate_features(text[max(0, a - REACH) : a], value, text[b : b + REACH], language)))
            if at:
                types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.record_batch([part.column(0).take(pa.array(at)), *columns], names=["id", "start", "length", "value", "features"])

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def learn(findings: DataFrame, trees: int = 30, depth: int = 8, seed: int = 5) -> RandomForestClassificationModel:
    """Forest for labelled findings: features (as from ``candidates``) and
    label, 1 for a real secret and 0 for a lookalike."""
    rows = store(findings.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")), "findings")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def find_secrets(
    docs: DataFrame,
    model: RandomForestClassificationModel,
    language: Language,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """All candidates judged: id, start, length, value_sha256 (the value itself
    is not repeated), score (0 to 1) and secret."""
    judged = model.transform(candidates(docs, language, id_col, text_col).withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return judged.select(
        id_col, "start", "length", F.sha2("value", 256).alias("value_sha256"), score.alias("score"), (score >= threshold).alias("secret")
    )
