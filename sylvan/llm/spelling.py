"""Grouping words with their spelling variants through permuterm rotations.

A word with an end mark has as many rotations as it has characters and one
more.  Turn it so that an edited character comes last, and what stands before
that character is the same for all words that differ there only.  It is also
the whole rotation of the word without that character.  So in the order of all
rotations, words one replacement apart share a prefix, and a word one deletion
away is that prefix.  Each prefix names a group with at most one word for each
character of the alphabet.  The rotations of long words are named by digests.

A group reports to each of its words how many neighbours it found there and
which is the commonest.  A pair differs at one position only, and of a run of
equal characters only the first counts as deleted, so no pair counts twice.

Defined cases: a null text has no words; a null id counts as empty where an
occurrence is keyed; ties between neighbours go to the first in code-point
order; repeated rows count again; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store, text_slices

END = "$"  # stands in no word
LONG = 64  # characters from which rotations are named by digests
LETTERS = "A-Za-zÀ-ÿ"


def with_slips(doc_id, word: str, every: int) -> str:
    """``word`` as document ``doc_id`` spells it: in one of ``every`` cases, by
    a checksum of both, one character is left out."""
    mark = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = mark % len(word)
    return word if mark % every else word[:at] + word[at + 1 :]


def word_counts(
    docs: DataFrame, shortest: int = 7, least: int = 2, slips: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(word, n) of all words of Latin letters, A-Z in lower case, with at least
    ``shortest`` characters and ``least`` occurrences.  With ``slips``, one in
    so many words of a document is misspelt on purpose (see ``with_slips``)."""
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches):
        def rows_of(counts):
            batch = pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            yield from text_slices([batch], 0)

        counts, read = Counter(), 0
        for part in text_slices(batches, 1, 2 << 20):
            read += part.nbytes
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = run.findall((text or "").encode().lower().decode())
                if slips:
                    for word, n in Counter(found).items():
                        counts[with_slips(doc_id, word, slips)] += n
                else:
                    counts.update(found)
            if len(counts) > 500_000 or read > 64 << 20:
                yield from rows_of(counts)
                counts, read = Counter(), 0
        yield from rows_of(counts)

    found = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter((F.col("n") >= least) & (F.length("word") >= shortest))


def _long_turns(batches):
    """Rotations of long words (place, word), named by digests of what stands
    before and behind the edited character, which takes linear time."""
    types = (pa.int64(), pa.string(), pa.string())
    for batch in batches:
        for place, word in zip(*(c.to_pylist() for c in batch.columns)):
            before, behind = (_digests(w) for w in (word, word[::-1]))
            turns = [(place, before[i] + behind[len(word) - i], "whole") for i in range(len(word) + 1)]
            if len(word) > LONG:
                kinds = ["again" if a == b else "edited" for a, b in zip(" " + word, word)]
                turns += [(place, before[i] + behind[len(word) - i - 1], kind) for i, kind in enumerate(kinds)]
            for a in range(0, len(turns), 50_000):
                part = zip(*turns[a : a + 50_000])
                yield pa.record_batch([pa.array(c, t) for c, t in zip(part, types)], names=["place", "prefix", "kind"])


def _digests(word: str) -> list[str]:
    """Digest of the first 0, 1, 2, ... characters of ``word``."""
    state = blake2b(digest_size=12)
    out = [state.hexdigest()]
    for character in word:
        state.update(character.encode())
        out.append(state.hexdigest())
    return out


def rotations(words: DataFrame) -> DataFrame:
    """(place, prefix, kind) of every word of ``words`` (place, word): its whole
    rotations, and those without their last, ``edited`` character."""
    turned = F.expr(f"""
        transform(sequence(0, length(word)), i -> struct(
            concat(substring(word, i + 1), '{END}', substring(word, 1, i)) AS prefix, 'whole' AS kind))""")
    # Character i comes last when the word is turned behind it; the end mark itself is never edited.
    edited = F.expr(f"""
        transform(sequence(1, length(word)), i -> struct(
            concat(substring(word, i + 1), '{END}', substring(word, 1, i - 1)) AS prefix,
            if(i > 1 AND substring(word, i, 1) = substring(word, i - 1, 1), 'again', 'edited') AS kind))""")
    short = words.filter(F.length("word") <= LONG).select("place", F.explode(F.concat(turned, edited)).alias("turn"))
    # Words of LONG characters are also turned the other way, to meet those with one more.
    long = words.filter(F.length("word") >= LONG).select("place", "word")
    return short.select("place", "turn.*").unionByName(long.mapInArrow(_long_turns, "place long, prefix string, kind string"))


def neighbours(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (place, word) with others one edit away:
    place, n_near (their number) and best (the least place among them)."""
    # At most one whole word and one word for each character share a prefix.
    groups = rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("held"))
    near = F.expr("""
        transform(held, w -> struct(w.place AS place, filter(held, o -> o.place <> w.place
            AND NOT (w.kind = 'whole' AND o.kind = 'again') AND NOT (w.kind = 'again' AND o.kind = 'whole')) AS near))""")
    return (
        groups.filter("size(held) > 1").select(F.explode(near).alias("row")).select("row.*").filter("size(near) > 0")
        .groupBy("place").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.expr("near[0].place")).alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms from every word of ``forms``
    (word, form).  Each pass doubles the length that is followed."""
    reached = store(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        if moved.filter("further is not null").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word of ``words`` (word, n) with its usual form.

    The form is the commonest word one edit away if it is at least ``times`` as
    frequent; following forms leads to the root.  Returns word, form, root, n,
    n_near and form_n.
    """
    # Places follow the order in which neighbours are preferred.
    ordered = words.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id())
    counted = store(ordered, "word-counts")
    forms = counted.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = neighbours(counted).join(forms, "best")
    usual = F.col("form_n") >= times * F.col("n")
    named = store(
        counted.join(near, "place", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
