"""Quality scores from a sparse ensemble of rules.

A random forest is grown on text statistics of labelled documents.  Every path
from a root to a node is a rule, a conjunction of comparisons.  A lasso
logistic regression on the rules keeps the few that matter, and these are
compiled into one Spark column expression over the statistics.

The model is fitted on a sample of labelled documents whose size is bounded by
``sample_rows``; scoring covers every document and its whole text.

Defined cases: a null or empty text has all statistics 0 and is scored like
any other; labelled ids without a document are ignored; of repeated labels the
larger counts; with one label only, every score is that label; an empty table
gives an empty result; further columns of any name are kept, and one named like
the score is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sylvan.llm.common import store

STATISTICS = [
    "words",  # logarithm of the number of words
    "word_length",  # mean bytes of a word
    "upper",  # share of A-Z among the bytes
    "digits",
    "stops",  # share of . , ; : ' " ( ) - ?
    "symbols",  # share of other ASCII punctuation
    "distinct",  # distinct words for each word, over the square root of their number
    "commonest",  # share of the commonest word
    "stutter",  # share of words equal to the one before
    "repeated_lines",  # share of lines that occurred before
    "worst_line",  # largest share of symbols and capitals in a line of 40 bytes or more
]

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:'\"()-?"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_STOP & ~_DIGIT & ~_UPPER & ~((_BYTES >= 97) & (_BYTES <= 122))


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, codes = len(words), np.frombuffer(raw, np.uint8)
    counts = np.bincount(codes, minlength=256)
    share = lambda kind: float(counts[kind].sum()) / len(raw)
    seen = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    bad = np.concatenate([[0], np.cumsum((_UPPER | _SYMBOL)[codes])])
    ends = np.append(np.flatnonzero(codes == 10), len(raw))
    starts = np.concatenate([[0], ends[:-1] + 1])
    long = ends - starts >= 40
    worst = ((bad[ends] - bad[starts])[long] / (ends - starts)[long]).max(initial=0.0)
    return (
        float(np.log1p(n)), len(raw) / n - 1, share(_UPPER), share(_DIGIT), share(_STOP), share(_SYMBOL),
        len(seen) / n**0.5, max(seen.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), float(worst),
    )


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in text], columns=STATISTICS, dtype=float)


Rule = tuple[tuple[str, str, float], ...]  # comparisons (statistic, "<=" or ">", value), all true


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: str) -> Column:
        """Score of the statistics in the struct column ``stats``, 0 to 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: Rule, stats: str) -> Column:
    """Whether all comparisons of a rule are true."""
    out = F.lit(True)
    for name, sign, value in rule:
        column = F.col(stats)[name]
        out = out & (column <= value if sign == "<=" else column > value)
    return out


def tree_rules(description: str) -> set[Rule]:
    """The rule of every node below the roots in a forest's description."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(m[1])]
            path.append((len(m[1]), (STATISTICS[int(m[2])], m[3], float(m[4]))))
            rules.add(tuple(sorted({p[1] for p in path})))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(
    labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 11
) -> RuleEnsemble:
    """Fit an ensemble to rows of ``stats`` (struct) and ``label`` (0 or 1)."""
    rows = labelled.select("stats", F.col("label").cast("double").alias("label"))
    found = [r[0] for r in rows.select("label").distinct().collect()]  # at most two labels
    if len(found) < 2:
        return RuleEnsemble(50.0 if found == [1.0] else -50.0, {})
    vector = lambda columns: array_to_vector(F.array(*columns)).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        rows.select("label", vector([F.col("stats")[s] for s in STATISTICS]))
    )
    rules = sorted(tree_rules(forest.toDebugString))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        rows.select("label", vector([holds(r, "stats").cast("double") for r in rules]))
    )
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000
) -> RuleEnsemble:
    """Fit on the documents named in ``labels`` (id, label), or on an even
    sample of about ``sample_rows`` of them if there are more."""
    known = labels.filter("label is not null").groupBy(F.col(id_col).alias("known_id")).agg(F.max("label").alias("label"))
    parts = 1 << 20
    kept = min(parts, parts * sample_rows // max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("known_id"), F.lit(parts)) < kept)
    texts = docs.select(F.col(id_col).alias("known_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "known_id")  # bounded by sample_rows
    stored = store(rows.select(statistics("text").alias("stats"), "label"), "quality-sample")
    return fit_rules(stored.coalesce(4))


def with_scores(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality score of every text."""
    row = docs.select(F.struct("*").alias("row"), statistics(F.col(text_col)).alias("stats"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != score_col]
    return row.select(*kept, model.score("stats").alias(score_col))
