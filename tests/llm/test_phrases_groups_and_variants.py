"""Phrases, near copies and spelling variants against brute force."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from sylvan.llm import collocations, minhash, spelling

WORDS = "river stone light paper green window market silver garden winter copper bridge".split()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected_phrases(rows, least, most):
    """rows: (lang, text)"""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    if 100 * a >= 80 * f[p[i : i + n]]:
                        covered.add(p[i : i + n])
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def expected_groups(rows, words, percent):
    """rows: (id, text); returns {id: (n, component)}"""
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            a, b = sets[i], sets[j]
            if percent * max(len(a), len(b)) <= 100 * min(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def expected_variants(rows, slips, times):
    """rows: (id, text)"""
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = crc32(f"{i}:{run}".encode())
            counts[run if h % slips else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(set)
    shorter = defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            less = w[:i] + w[i + 1 :]
            shorter[less, i].add(w)
            if less in counts:
                near[w].add(less)
                near[less].add(w)
    for group in shorter.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang) with repeated phrases, copies with a few changed
    words, rare spellings, null, empty and very long texts; made up."""
    rng = random.Random(7)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ware", "é"]) for _ in range(rng.randrange(1, 120))) for _ in range(50)]
    texts += [None, "", " \n\t", "One", "one TWO", "one two three", "One two  three", "É é", "é é", "wait...what?", "a,b;c:d"]
    for i in range(60):
        words = texts[i % 4 + 10].split() * 2
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = f"changed{rng.choice('abcdefgh')}"
        texts.append(" ".join(words))
    texts += ["silverware market. " * 40, "garden silverware market\nwinter copper bridge " * 30, "x" * 900, "silverwere aabbccddee aabccddee aabbccdde"] * 2
    texts += [" ".join(rng.choice(WORDS) for _ in range(30_000))]
    return [(i * 3, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use inside."""
    odd = [(*r, i, "x", None, 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(odd, "doc_id long, text string, lang string, id long, key string, node string, n int").repartition(6).cache()


def test_phrases_equal_brute_force(docs, rows):
    for least, most in ((5, 2000), (30, 7)):
        want = expected_phrases([(lang, t) for _, t, lang in rows], least, most)
        found = collocations.collocations(docs, least, most)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert want and {tuple(r) for r in found.collect()} == want
    assert collocations.collocations(docs.filter("doc_id < 0")).count() == 0


def test_frequent_keys_survive_small_summaries():
    rng = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(40), 30), rng.integers(1000, 10**9, 20_000)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = collocations.FrequentKeys(len(keys) // 30 + 1)
    for part in np.array_split(keys, 50):
        summary.merge(part, np.ones(len(part), np.int64))
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.lost < 30
    assert set(range(40)) <= set(summary.at_least(30).tolist())


def test_packed_keys_keep_their_leading_bits():
    keys = np.sort(np.random.default_rng(2).integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2))
    for bits in (6, 20):
        for part in np.unique(keys >> np.uint64(64 - bits)):
            own = keys[keys >> np.uint64(64 - bits) == part]
            again = collocations.unpacked(collocations.packed(own, bits), bits, int(part))
            assert (again >> np.uint64(24) == own >> np.uint64(24)).all()


def test_near_copy_groups_equal_brute_force(docs, rows, monkeypatch):
    want = expected_groups([r[:2] for r in rows], 3, 85)
    assert len({c for _, c in want.values()}) < len(want) - 20
    for block in (1000, 3):  # small blocks split every group into many units
        monkeypatch.setattr(minhash, "BLOCK", block)
        found = minhash.similarity_groups(docs).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash.similarity_groups(docs.filter("doc_id < 0")).count() == 0


def test_rows_without_id_are_linked_with_nothing(spark):
    text = "made up words for one short test"
    found = minhash.similarity_groups(spark.createDataFrame([(None, text), (4, text), (2, text)], "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(None, 5, None, True), (4, 5, 2, False), (2, 5, 2, True)}


def test_a_block_gives_no_more_links_than_join_its_sets():
    """90 sets that are all similar and 30 that are similar to none of them."""
    names = [bytes([i]) for i in range(120)]
    sets = [np.array(sorted({*range(100), 1000 + i}) if i < 90 else range(10_000 * i, 10_000 * i + 50), np.uint64) for i in range(120)]
    block, links = minhash.Block(), []
    for i in range(0, 120, 2):
        block.add(names[i], names[i], sets[i])
    block.close()
    for i in [*range(1, 120, 2), *range(0, 120, 2)]:
        links += block.links(names[i], names[i], sets[i], 85)
    assert len(links) == 89
    reached = {names[0]}
    for _ in links:
        reached |= {x for pair in links if reached & {*pair} for x in pair}
    assert reached == {*names[:90]}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 3, 40, 5000):
        shared = rng.integers(0, 2**63, size).astype(np.uint64)
        a, b = (np.concatenate([shared, rng.integers(0, 2**63, size // 3).astype(np.uint64)]) for _ in "ab")
        agree = (minhash.sketch(a) == minhash.sketch(b)).mean()
        true = size / (size + 2 * (size // 3))
        assert abs(agree - true) < 0.15
        assert (minhash.sketch(a) == minhash.sketch(a[::-1])).all()


def test_variants_equal_brute_force(docs, rows, spark):
    for slips in (31, 2):
        want = expected_variants([r[:2] for r in rows], slips, 10)
        words = spelling.word_counts(docs, slips=slips)
        found = spelling.spelling_variants(words).collect()
        assert want and {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    long = "ab" * 31 + "cc"  # 64 letters; made up, with neighbours on both sides of that length
    odd = [long, long[1:], long + "c", long[:-1], "z" + long, "y" + long, "y" + long[1:], "zz" + long, "q" * 300_000, "q" * 299_999]
    texts = [(i, " ".join(odd[i:] + odd)) for i in range(len(odd))]
    found = spelling.spelling_variants(spelling.word_counts(spark.createDataFrame(texts, "doc_id long, text string")), times=1).collect()
    few = [(i, " ".join(w for w in t.split() if len(w) < 1000)) for i, t in texts]
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found if len(r.word) < 1000} == expected_variants(few, 10**9, 1)
    assert {r.n_near for r in found if len(r.word) > 1000} == {1}
    chain = spark.createDataFrame([("abcdefg", 5000), ("abcdefh", 500), ("abcdeih", 50), ("abcjeih", 5), ("abcjeihh", 5)], "word string, n long")
    assert {r.word: r.root for r in spelling.spelling_variants(chain).collect()} == dict.fromkeys(
        ["abcdefg", "abcdefh", "abcdeih", "abcjeih"], "abcdefg") | {"abcjeihh": "abcjeihh"}
    assert spelling.spelling_variants(spelling.word_counts(docs.filter("doc_id < 0"))).count() == 0
