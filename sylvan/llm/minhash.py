"""Near copies of documents by the similarity of their word shingles.

Every document's shingle set gets a sketch by rounds of hashed placement: in a
round each shingle falls into one of ``COORDINATES`` bins with a hash value,
and a bin keeps the least value of its first round that reaches it.  A second
series of rounds puts all shingles into one given bin each, so every
coordinate fills, however small the set is.  Two sets agree in a coordinate
with the probability of their similarity, and the coordinates' mean lies
closer to it than with separately hashed ones.

Bands of coordinates are the keys under which sets meet.  Equal sets are
combined first.  Each key's sets are compared with one of them, its pivot;
links that this finds mostly join the whole group.  Where a group still has
sets outside its largest component, those are compared with all others, in
blocks of bounded size, each of which gives only the links that join its sets.
Every link is confirmed on the full sets.

Two sets with a similarity of 0.85 share no band with a probability below
1e-9.  Shingles are compared by 64-bit keys made from BLAKE2 digests.

Defined cases: texts with fewer words than a shingle have their whole sequence
as one shingle; a text without words, null included, has an empty set and is
linked with nothing; a document without an id is linked with nothing and has
no component; rows that share an id are compared each by itself; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store, text_slices
from sylvan.llm.components import connected_components
from sylvan.llm.words import joined_keys, mixed, split_words
from sylvan.session import maybe_broadcast

BANDS, BAND_WIDTH = 40, 5
COORDINATES = BANDS * BAND_WIDTH
BLOCK = 1000  # sets on either side of a comparison
_ROUND = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], words: int):
    """The sorted keys of the different shingles of each text."""
    found = split_words([(t or "").encode().lower() for t in texts])
    keys = found.keys()
    bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(joined_keys(keys[a:b], min(words, b - a))) if b > a else np.empty(0, np.uint64)


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """``size`` coordinates of a set that is not empty.

    Values of later rounds are larger, so looking at more rounds than needed
    changes nothing, and rounds are taken several at a time.
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done, many = 0, max(1, 4 * size // len(shingles))
    while done < size and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(size, done + many), dtype=np.uint64)[:, None]
        hashes = mixed(shingles[None, :] + (rounds + np.uint64(1)) * _ROUND)
        place = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        np.minimum.at(bins, place.ravel().astype(np.int64), (rounds << np.uint64(48) | hashes >> np.uint64(16)).ravel())
        done += many
    for i in np.flatnonzero(bins == np.iinfo(np.uint64).max):  # every shingle goes into the bin of its round
        late = np.array([size + i], np.uint64)
        bins[i] = (late << np.uint64(48) | mixed(shingles + (late + np.uint64(1)) * _ROUND).min() >> np.uint64(16))[0]
    return bins


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Key of every band of the sketch of a set that is not empty."""
    bands = sketch(shingles).reshape(BANDS, BAND_WIDTH)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_WIDTH):
        out = mixed(out * _ROUND + bands[:, i])
    return out


def _signatures(batches, words: int):
    """(id, n, node, bands) of texts (id, text); a node is a digest of a set."""
    for part in text_slices(batches, 1, 4 << 20):
        n, nodes, bands = [], [], []
        for found in shingle_sets(part.column(1).to_pylist(), words):
            n.append(len(found))
            nodes.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            bands.append(band_keys(found).view(np.int64) if len(found) else None)
        yield pa.record_batch(
            [part.column(0), pa.array(n, pa.int64()), pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n", "node", "bands"],
        )


def _shingles(batches, words: int):
    """(node, n, shingles) of texts (node, text) whose set has that digest."""
    for part in text_slices(batches, 1, 4 << 20):
        out = []
        for node, found in zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist(), words)):
            raw = found.tobytes()
            if hashlib.blake2b(raw, digest_size=16).digest() == node:
                out.append((node, len(found), raw))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))], names=["node", "n", "shingles"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets (sorted) share ``percent`` of their union."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    shared = int((b[at] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of 4,096 bits with one bit set for each shingle."""
    out = np.zeros(4096, bool)
    out[(shingles >> np.uint64(52)).astype(np.int64)] = True
    return np.packbits(out).view(np.uint64)


class Block:
    """Sets that one comparison holds at once."""

    def __init__(self):
        self.nodes, self.parts, self.sets = [], [], []
        self.numbers, self.joined = {}, {}  # of components, and which of them links have joined to which

    def add(self, node: bytes, part: bytes, shingles: np.ndarray) -> None:
        self.nodes.append(node)
        self.parts.append(part)
        self.sets.append(shingles)

    def close(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        self.bits = np.array([_bits(s) for s in self.sets])
        self.components = np.array([self.component(p) for p in self.parts])

    def component(self, part: bytes) -> int:
        """Number of the component that ``part`` belongs to by now."""
        number = self.numbers.setdefault(part, len(self.numbers))
        while number in self.joined:
            number = self.joined[number]
        self.numbers[part] = number
        return number

    def links(self, node: bytes, part: bytes, shingles: np.ndarray, percent: int):
        """Links of ``shingles`` to similar sets of other components.

        A link joins the two components, so all links of a block are fewer
        than the sets that it has seen, however many of these are similar.
        """
        alone = np.bitwise_count(_bits(shingles) & ~self.bits).sum(axis=1, dtype=np.int64)  # so many shingles at least are missing there
        most = np.minimum(len(shingles) - alone, self.sizes)
        near = 100 * most >= percent * (len(shingles) + self.sizes - most)
        own = self.component(part)
        for i in np.flatnonzero(near & (self.components != own)):
            other = int(self.components[i])
            if other != own and similar(shingles, self.sets[i], percent):
                self.joined[other] = own
                self.components[self.components == other] = own
                yield node, self.nodes[i]


def compare(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between the two sides of every unit.

    ``units`` has unit, held (whether a set is on the side that is kept in
    memory, at most BLOCK sets), node and part (its component so far).
    """

    def links(batches):
        unit, block, closed = None, None, False
        for batch in batches:
            out = []
            names, held, nodes, parts = (batch.column(i).to_pylist() for i in range(4))
            for i, name in enumerate(names):
                shingles = np.frombuffer(batch.column(4)[i].as_buffer(), "<u8")
                if name != unit:
                    unit, block, closed = name, Block(), False
                if held[i]:
                    block.add(nodes[i], parts[i], shingles)
                    continue
                if not closed:
                    block.close()
                    closed = True
                if block.nodes:
                    out.extend(block.links(nodes[i], parts[i], shingles, percent))
            u, v = zip(*out) if out else ((), ())
            yield pa.record_batch([pa.array(u, pa.binary()), pa.array(v, pa.binary())], names=["u", "v"])

    return (
        units.join(sets.select("node", "shingles"), "node").select("unit", "held", "node", "part", "shingles")
        .repartition("unit").sortWithinPartitions("unit", F.desc("held"))
        .mapInArrow(links, "u binary, v binary").distinct()
    )


def _share(node: str, size) -> F.Column:
    """A number below ``size`` for every node, always the same."""
    return F.pmod(F.xxhash64(F.col(node), F.lit(1)), size)


def pivot_units(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Units that compare every set with the pivots of its keys."""
    pairs = (
        members.join(groups, "key").filter("node <> pivot")
        .filter(100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n"))
        .select("node", "pivot", "held").distinct()
    )
    unit = F.xxhash64("pivot", _share("node", F.ceil(F.col("held") / BLOCK)))
    pairs = pairs.groupBy("node", "pivot").agg(F.max("held").alias("held")).select(unit.alias("unit"), "node", "pivot")
    return pairs.select("unit", F.lit(False).alias("held"), "node", F.col("node").alias("part")).unionByName(
        pairs.select("unit", F.lit(True).alias("held"), F.col("pivot").alias("node"), F.col("pivot").alias("part")).distinct()
    )


def rest_units(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Units that compare, in every key's group, the sets outside the largest
    component with all sets of the group."""
    placed = members.join(parts, "node", "left").withColumn("part", F.coalesce("root", "node")).select("key", "node", "part")
    sizes = placed.groupBy("key", "part").agg(F.count("*").alias("n"))
    groups = sizes.groupBy("key").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("strays")
    ).filter("strays > 0")
    blocks = lambda c: F.ceil(F.col(c) / BLOCK).cast("int")
    rows = placed.join(groups, "key").withColumn("i", blocks("strays")).withColumn("j", blocks("all"))
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    unit = F.xxhash64("key", "a", "b").alias("unit")
    strays = rows.filter("part <> largest").withColumn("a", _share("node", F.col("i")).cast("int")).withColumn("b", every("j"))
    others = rows.withColumn("b", _share("node", F.col("j")).cast("int")).withColumn("a", every("i"))
    return strays.select(unit, F.lit(True).alias("held"), "node", "part").unionByName(
        others.select(unit, F.lit(False).alias("held"), "node", "part")
    )


def similarity_groups(
    docs: DataFrame, words: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group of every document: id, n_shingles, component_id (the smallest id
    that links reach, its own included) and kept (whether that is its own).

    Documents are linked if they share ``percent`` of their joint shingles, of
    ``words`` words each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    marked = store(
        rows.mapInArrow(lambda b: _signatures(b, words), f"id {id_type}, n long, node binary, bands array<long>"), "shingle-sketches"
    )
    named = marked.filter("id is not null and node is not null")
    distinct = store(named.groupBy("node").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands")), "distinct-sets")
    each = distinct.select("node", "n", F.explode("bands").alias("key"))
    groups = store(
        each.groupBy("key").agg(F.min(F.struct("node", "n")).alias("pivot"), F.count("*").alias("held")).filter("held > 1")
        .select("key", "pivot.node", F.col("pivot.n").alias("pivot_n"), "held").withColumnRenamed("node", "pivot"),
        "band-groups",
    )
    members = store(each.join(groups.select("key"), "key"), "band-members")

    met = members.select("node").distinct().join(distinct.select("node", "first"), "node")
    met = store(met, "met-sets")
    texts = rows.join(maybe_broadcast(met, 64 * met.count()), F.col("id") == F.col("first")).select("node", "text")
    sets = store(
        texts.mapInArrow(lambda b: _shingles(b, words), "node binary, n long, shingles binary").dropDuplicates(["node"]), "met-shingles"
    )

    links = store(compare(pivot_units(members, groups, percent), sets, percent), "pivot-links")
    parts = connected_components(links)
    rest = compare(rest_units(members, parts), sets, percent)
    roots = connected_components(links.unionByName(rest))

    placed = distinct.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(lowest, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return marked.join(components, "node", "left").withColumn("component_id", F.when(F.col("id").isNotNull(), own)).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
