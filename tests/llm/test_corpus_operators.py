"""The corpus operators against brute force on small invented rows."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylvan.llm import exact_dedup, mixing, packing, quality, search, secrets, simhash, substrings, toolchat, warc

WORDS = "river stone light paper green window market silver garden winter copper bridge".split()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source) with copies, near copies, shared passages, null,
    empty and very long texts, and odd white space; made up for the tests."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 160))) for _ in range(60)]
    shared = " ".join(f"common{i}" for i in range(45))
    texts += [texts[0]] * 30 + [texts[1].upper(), None, "", None, " \n\t ", "É é", "é é", "one two three"]
    texts += [f"{texts[i]} {shared}\n{texts[i + 1]}" for i in range(2, 12)]
    texts += [texts[5].replace(" ", "\n", 3), " ".join(texts[20:40] * 8), "same " * 400, texts[3] + " end", "a  b c \n\nd"]
    return [(i * 3, t, [None, "b", "a", "c", "a"][i % 5]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use inside."""
    odd = [(*r, i, "x", None) for i, r in enumerate(rows)]
    return spark.createDataFrame(odd, "doc_id long, text string, source string, id long, key string, row string").repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("doc_id < 0")


def test_exact_groups(docs, rows, no_docs):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lower(text)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_groups(docs, capacity=8, max_depth=6).collect()} == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert kept.columns == docs.columns
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_texts_that_share_an_id_are_judged_alone(spark):
    made = [(1, "copy", 0), (1, "only one", 0), (2, "COPY", 0), (3, "long " * 200_000, 0), (4, "Long " * 200_000, 0), (None, "copy", 0)]
    table = spark.createDataFrame(made, "doc_id long, text string, gone_id int")
    kept = exact_dedup.drop_exact_copies(table).collect()
    assert sorted((r.doc_id or 0, r.text[:8]) for r in kept) == [(0, "copy"), (1, "only one"), (2, "COPY"), (4, "Long Lon")]


def test_directory_splits_overfull_buckets(spark):
    entries = spark.range(2000).selectExpr("xxhash64(id) key")
    found = exact_dedup.directory(entries, capacity=100, max_depth=10).collect()
    sizes = Counter()
    bucket = {r.prefix: r.bucket for r in found}
    for r in entries.collect():
        sizes[bucket[(r.key & (1 << 64) - 1) >> 54]] += 1
    assert max(sizes.values()) <= 100 and sum(sizes.values()) == 2000
    assert len(sizes) < 64


def test_mix_meets_targets(docs, rows, no_docs):
    size = {i: len((t or "").encode().split()) for i, t, _ in rows}
    per_source = Counter()
    for i, _, s in rows:
        per_source[s] += size[i]
    # Shares by weight 3, 1, 2, 3 for a, b, c, null; none above twice its size.
    weights, total = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values())
    full = set()
    while True:
        rest = total - sum(2 * per_source[s] for s in full)
        level = rest / max(1, sum(w for s, w in weights.items() if s not in full))
        over = {s for s in weights if s not in full and level * weights[s] > 2 * per_source[s]}
        if not over:
            break
        full |= over
    want = {s: 2 * per_source[s] if s in full else level * weights[s] for s in weights}
    found = mixing.mixed_amounts(docs).collect()
    source = {i: s for i, _, s in rows}
    taken = Counter()
    for r in found:
        assert r["size"] == size[r.doc_id] and r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(found) == len(rows)
    assert all(abs(want[s] - taken[s]) <= 1 for s in weights)
    text, copies, words = {i: t for i, t, _ in rows}, Counter(), Counter()
    for r in mixing.mix_documents(docs).collect():
        copies[r.doc_id] += 1
        words[r.doc_id] += len(r.text.encode().split())
        assert r.text == text[r.doc_id] or text[r.doc_id].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})
    assert copies == Counter({r.doc_id: -(-r.taken // r["size"]) for r in found if r.taken})
    assert mixing.mixed_amounts(no_docs).count() == 0


def test_mix_meets_targets_of_few_and_long_documents(spark):
    made = [(i, "w " * 100, "a") for i in range(10)] + [(10, " x\n" * 1000, "b"), (11, "y " * 700, "c"), (12, "z " * 90, "c")]
    made += [(None, "v " * 50, "d")] * 20  # without ids
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    for share in (0.3, 0.5, 1.5):
        amounts = mixing.mixed_amounts(table, share=share).collect()
        size, taken, target = Counter(), Counter(), {}
        for r in amounts:
            s = "d" if r.doc_id is None else "abcc"[max(0, r.doc_id - 9)]
            size[s], taken[s], target[s] = size[s] + r["size"], taken[s] + r.taken, r.target
        assert all(0 < target[s] <= 2 * size[s] for s in "abcd")
        assert all(abs(taken[s] - target[s]) <= 1 for s in "abc") and -1 <= target["d"] - taken["d"] <= 20
        mixed = Counter()
        for r in mixing.mix_documents(table, share=share).collect():
            mixed[r.source] += len(r.text.split())
        assert mixed == taken


def test_near_copies(docs, rows, no_docs):
    prints = {i: simhash.fingerprint(t, 4) for i, t, _ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        before = dict(component)
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == set(component.values())
    assert simhash.near_copies(no_docs).count() == 0


def test_golay_keys_meet_within_four_bits():
    rng, nearest = np.random.default_rng(1), simhash.codeword_table()
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(v, nearest)[::-1]))) for v in (a, b)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(3000))


def test_linked_tree_joins_what_links_join():
    near = np.array([0, 1, 3, 7, 15, 31, 63, 127, 255, 511, 1023, 7 << 40, (7 << 40) + 1], np.uint64)
    edges = simhash.linked_tree(near, 1)
    assert len(edges) == 11 and (7 << 40, (7 << 40) + 1) in edges


def test_repeated_passages_go(docs, rows, no_docs):
    length = 35
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    seen = Counter(tuple(w[a : a + length]) for w in words.values() for a in range(len(w) - length + 1))
    want = set()
    for i, w in words.items():
        gone = {b for a in range(len(w) - length + 1) if seen[tuple(w[a : a + length])] > 1 for b in range(a, a + length)}
        want.add((i, len(w), len(gone), b" ".join(x for b, x in enumerate(w) if b not in gone).decode()))
    assert {tuple(r) for r in substrings.remove_repeats(docs).collect()} == want
    # Nearly every run is crowded and gets longer prefixes.
    assert {tuple(r) for r in substrings.remove_repeats(docs, part_windows=3).collect()} == want
    assert any(0 < n < total for _, total, n, _ in want)
    assert substrings.remove_repeats(no_docs).count() == 0


def test_passages_of_different_words_stay(spark):
    """Two made-up texts that differ in one word of 1,024 letters, a pattern
    that sums of powers cannot tell from its mirror image."""
    pattern = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    words = [f"w{i}" for i in range(34)]
    texts = [" ".join([*words, w]) for w in (pattern, pattern.translate(str.maketrans("ab", "ba")))]
    found = substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.n_removed for r in found.collect()] == [0, 0]


def test_packing_round_trip(docs, rows, no_docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text, _ in rows:
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == list(itertools.accumulate([0] + [p.length for p in parts]))[:-1]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(itertools.accumulate([0] + [p.length for p in parts]))[:-1]
        assert sum(p.length for p in parts) <= 1024
    assert len(by_sequence) <= sum(p.length for p in pieces) / 1000 + docs.rdd.getNumPartitions() + 1
    assert packing.pack_documents(no_docs).count() == 0


def test_added_tokens_are_one_id(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    texts = [f"one {end} two", end, f"{end}{end}\n\n{end} x", f"a  {end}  b", "<|endoftext|", f"É{end}é", f"<|{end}|>"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for p in sorted(packing.pack_documents(table).collect(), key=lambda p: p.start):
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found[0] == [505, 220, 50256, 734, 0]
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


def test_white_space_of_any_length_is_packed(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    pieces = defaultdict(list)
    for r in packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4")
        assert ids.tolist() == encode(text, add_special_tokens=False).ids + [0]


def test_archives_resolve_revisits(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "text " * 300
    pages = [(1, "http://a", long), (2, None, long), (9, "http://b\r\nX: y", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "v", long + "!")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), scratch_dir + "/w", records_per_file=2)
    found = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, scratch_dir + "/w")).collect()}
    assert len(found) == len(pages)
    for i, url, html in pages:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 9) if i in (1, 2) else ("response", None))
        assert found[i].payload == (None if i in (1, 2) else html or "")
    assert found[2].url is None and found[9].url == "http://b%0D%0AX: y"
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, scratch_dir + "/e")
    assert warc.read_archives(spark, scratch_dir + "/e").count() == 0


def test_archives_are_read_as_a_stream(spark, scratch_dir):
    rng = random.Random(8)  # made-up payloads of line breaks in every order, also at both ends
    texts = ["".join(rng.choice(["\r", "\n", "\r\n", "\r\n\r\n", "é", "WARC/1.1"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts.append("\r\n\r" * 300_000)
    table = spark.createDataFrame([(i, "u", t, "x") for i, t in enumerate(texts)], "page_id long, url string, html string, original string")
    warc.write_archives(table.repartition(3), scratch_dir + "/w", records_per_file=70)
    assert {r.page_id: r.payload for r in warc.read_archives(spark, scratch_dir + "/w").collect()} == dict(enumerate(texts))


def test_quality_rules_separate_held_out_texts(spark):
    rng = random.Random(5)

    def text(good):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 80))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    made = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = quality.learn(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.with_scores(table, model).collect()}
    assert np.mean([(scores[i] > 0.5) == bool(y) for i, _, y in made[400:]]) > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "w " * 50_000, "z")], "doc_id long, text string, row string")
    assert all(0 <= r.score <= 1 for r in quality.with_scores(odd, model).collect())


def test_scores_with_clashing_columns(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    named = docs.select("*", F.lit("x").alias("label"), F.lit(1).alias("known_id"), F.lit("y").alias("score"), F.lit(0).alias("stats"))
    model = quality.learn(named, labels.unionByName(labels), sample_rows=1000)
    found = quality.with_scores(named, model)
    assert found.columns == [*[c for c in named.columns if c != "score"], "score"]
    assert found.count() == named.count() and found.filter("score between 0 and 1").count() == named.count()
    assert quality.with_scores(named.filter("doc_id < 0"), model).count() == 0


def test_rules_of_a_tree():
    described = "Tree 0\n  If (feature 0 <= 1.5)\n   If (feature 2 > 0.5)\n    Predict: 1\n   Else (feature 2 <= 0.5)\n    Predict: 0\n  Else (feature 0 > 1.5)\n"
    first, second = quality.STATISTICS[0], quality.STATISTICS[2]
    low = (first, "<=", 1.5)
    assert quality.tree_rules(described) == {
        (low,), tuple(sorted([low, (second, ">", 0.5)])), tuple(sorted([low, (second, "<=", 0.5)])), ((first, ">", 1.5),)
    }


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 24)) * rng.lognormal(size=(700, 1))
    vectors[300:500] = vectors[300]  # many ties
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [float("nan")] * 24), (1100, [None] + [1.0] * 23)]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    found = search.top_inner_products(table, table.vec_id % 50 == 0, block_vectors=64, block_queries=5, longest=20)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for i in range(0, 700, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        want |= {(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want
    more = table.withColumns({c: F.lit(1) for c in ("query", "v", "norm", "shell", "need", "reach")})
    assert {tuple(r) for r in search.top_inner_products(more, more.vec_id % 50 == 0).collect()} == want
    few = table.filter("vec_id < 3")
    assert search.top_inner_products(few, few.vec_id == 0).count() == 2
    none = table.filter("vec_id < 0")
    assert search.top_inner_products(none, none.vec_id == 0).count() == 0


def test_tool_calls_are_linked_and_checked(spark):
    # Invented conversation.
    messages = [
        (1, 0, "user", "hi", None, None, None),
        (1, 1, "assistant", None, "c", "add", '{"y": 2, "x": "$b"}'),
        (1, 1, "assistant", None, "b", "add", '{"y":1.5,"x":1}'),
        (1, 2, "tool", "3", "b", None, None),
        (1, 2, "tool", "5", "c", None, None),
        (1, 3, "assistant", None, "d", "fly", "{}"),
        (1, 3, "assistant", None, "e", "add", "{x"),
        (1, 3, "assistant", None, "f", "add", '{"x":1,"y":2,"z":3}'),
        (1, 3, "assistant", None, "g", "note", '{"t":"$h"}'),
        (1, 3, "assistant", None, "h", "note", '{"t":"$g"}'),
        (1, 3, "assistant", None, "i", "note", '{"t":"x"}'),
        (1, 4, "tool", None, "zz", None, None),
        (1, 5, "assistant", None, "j", "note", '{"t":"$5"}'),
        (1, 6, "tool", "paid", "j", None, None),
        (None, 7, "assistant", None, "k", "note", '{"t":"$j"}'),
    ]
    tools = [("add", "x", "integer", True), ("add", "y", "number", True), ("note", "t", "string", True)]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    schema = spark.createDataFrame(tools, "tool string, name string, type string, required boolean")
    found = toolchat.format_tool_chats(table, schema).collect()
    assert len(found) == len(messages)
    by = {(r.role, r.call_id): r for r in found}
    order = [(r.role, r.call_id) for r in sorted(found, key=lambda r: (r.turn or 9, r.step or 0)) if r.turn == 1]
    assert order == [("assistant", "b"), ("tool", "b"), ("assistant", "c"), ("tool", "c")]
    assert by["assistant", "b"].problem is None
    assert by["assistant", "b"].message == r'{"arguments":"{\"x\":1,\"y\":1.5}","call_id":"b","role":"assistant","tool":"add"}'
    assert {i: by["assistant", i].problem for i in "cdefghi"} == {
        "c": "missing or mistyped: x", "d": "unknown tool", "e": "malformed arguments", "f": "not a parameter: z",
        "g": "waits for no answered call", "h": "waits for no answered call", "i": "no result",
    }
    assert (by["assistant", "k"].problem, by["assistant", "k"].step) == ("no result", 1)
    assert by["tool", "zz"].problem == "no call"
    assert by["assistant", "j"].problem is None and by["assistant", "j"].step == 1


def test_long_chains_of_calls_are_ordered(spark):
    # Made-up calls: a chain of 100, a ring, and one that waits for two others.
    made = [(1, f"c{i}", '{"x":"$c%d"}' % (i - 1)) for i in range(100)] + [(2, "a", '{"x":"$b"}'), (2, "b", '{"x":"$a"}')]
    made += [(3, "p", "{}"), (3, "q", '["$p"]'), (3, "r", '["$p","$q"]')]
    calls = spark.createDataFrame(made, "conv_id long, call_id string, arguments string").repartition(4)
    want = {(1, f"c{i}", i) for i in range(100)} | {(3, "p", 0), (3, "q", 1), (3, "r", 2)}
    assert {tuple(r) for r in toolchat.call_steps(calls).collect()} == want
    few = calls.filter("conv_id > 1 or call_id in ('c0', 'c1', 'c2', 'c3')")
    want = {w for w in want if w[0] > 1 or w[2] < 4}
    assert {tuple(r) for r in toolchat.call_steps(few, most_links=2).collect()} == want
    assert toolchat.call_steps(calls.filter("conv_id > 3")).count() == 0


def test_values_of_any_form_are_candidates():
    # Invented credentials.
    key, run = "AKIA" + "Q7" * 8, "f00d" * 6
    for text, want in [
        ('password = "hunter2-xyz9"', ["hunter2-xyz9"]),
        ('password = "Tr0ub4dor&3.Zebra!9"', ["Tr0ub4dor&3.Zebra!9"]),
        ("password: Tr0ub4dor&3.Zebra!9, and", ["Tr0ub4dor&3.Zebra!9"]),
        ("api_key: AbCdEfGhIjKlMnOpQrStUvWx", ["AbCdEfGhIjKlMnOpQrStUvWx"]),
        ("postgres://app:s3c/ret", ["s3c/ret"]),
        ("postgres://app:p@ss!w@db:5432/main", ["p@ss!w", "5432/main"]),
        (f"密钥{key} é{key}", [key, key]),
        ("Authorization: Bearer abc.def", ["abc.def"]),
        ("a bearer x-1 b", ["x-1"]),
        ('{"Authorization": "Basic YTpi", "n":1,"pw":"it\'s \\" me"}', ["YTpi", "1", "it's \\\" me"]),
        (r'"{\"pw\": \"abc\"}"', ["abc"]),
        ("?user=me&key=k1&z=", ["me", "k1"]),
        (f"token={run} {run}=x", [run, run + "=", "x"]),
        (f'note: "{run} is it"', [run, f"{run} is it"]),
        ("pw='open", ["open"]),
        ("see https://example.com/a :: = \n", []),
    ]:
        assert [text[a:b] for a, b in secrets.candidate_spans(text)] == want, text


def test_hostile_texts_are_scanned_in_linear_time():
    for piece in ("a:", "=\"", "://a:", "&a", ":'\\", "&", "= ", "a", "0=", "bearer "):
        secrets.candidate_spans(piece * 200_000)


def test_secrets_are_told_from_lookalikes(spark):
    # Invented credentials and digests.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    contexts = [('token = "%s"', 1), ("password: %s", 1), ("commit %s", 0), ("/files/%s.png", 0)]
    made = [(i, f"{WORDS[zlib.crc32(b'%d' % i) % 12]} " + contexts[i % 4][0] % value(i) + " end", contexts[i % 4][1]) for i in range(400)]
    table = spark.createDataFrame([(*m, "x") for m in made], "doc_id long, text string, label int, value string")
    language = secrets.learn_language(table)
    model = secrets.learn(secrets.candidates(table.filter("doc_id < 200"), language).join(table.select("doc_id", "label"), "doc_id"))
    found = {r.doc_id: r for r in secrets.find_secrets(table.filter("doc_id >= 200"), model, language).collect()}
    assert len(found) == 200
    assert np.mean([found[i].secret == bool(y) for i, _, y in made[200:]]) > 0.95
    assert found[200].value_sha256 == hashlib.sha256(value(200).encode()).hexdigest()
    none = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert secrets.candidates(none, language).count() == 0
    assert secrets.learn_language(none) == secrets.Language(frozenset(), {})
    assert secrets.find_secrets(table.filter("doc_id < 0"), model, language).count() == 0


def test_secrets_in_contexts_never_trained_on(spark):
    # Invented credentials (random letters) and readable values of the same length and kind.
    rng = random.Random(4)
    known, new = ['token = "%s"', "set %s=1 title: %s", "name: %s"], ['credential = "%s"', "passphrase: %s", "theme=%s"]

    def row(i):
        secret = i % 2
        readable = "-".join(rng.choice(WORDS) for _ in range(3))
        value = "".join(rng.choice("bcdfghjklmnpqrstvwxz") if c != "-" else c for c in readable) if secret else readable
        context = rng.choice(known if i < 600 else new)
        return i, f"{' '.join(rng.choice(WORDS) for _ in range(9))} {context.replace('%s', value)}", secret

    made = [row(i) for i in range(900)]
    table = spark.createDataFrame(made, "doc_id long, text string, label int")
    language = secrets.learn_language(table)
    assert set(WORDS) <= language.words and language.likeness("silver") > language.likeness("xqzvkj")
    assert language.covered("silver-garden") == 12 / 13 and language.covered("s1lv3r") == 0
    findings = secrets.candidates(table.filter("doc_id < 600"), language).filter("value <> '1'")
    model = secrets.learn(findings.join(table.select("doc_id", "label"), "doc_id"))
    found = secrets.find_secrets(table.filter("doc_id >= 600"), model, language).collect()
    assert len(found) == 300 and np.mean([r.secret == bool(r.doc_id % 2) for r in found]) > 0.95
