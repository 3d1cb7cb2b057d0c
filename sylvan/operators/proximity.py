"""Complaints close to planted blocks, by years since planting."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.functions import geometry as G

TILE = 5  # side of a tile, in distances that count as near


def _binned(config: StudyConfig):
    return C.bin_event_time(C.event_time("year", "planting_year"), config.rel_year_min, config.rel_year_max)


def site_years(sites: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of site-years per binned event time: every site counts once for
    every study year.  Sites are counted by planting year first."""
    years = F.explode(F.sequence(F.lit(config.year_start), F.lit(config.year_end))).alias("year")
    return (
        sites.groupBy("planting_year").agg(F.count("*").alias("n")).select("planting_year", "n", years)
        .groupBy(_binned(config).alias("rel_year")).agg(F.sum("n").alias("site_years"))
    )


class Tile:
    """The sites that points of one tile can be near to.

    They lie in strips along x, each sorted by x.  Of a strip, the sites that
    are near wherever in the strip they lie are counted by their places in that
    order, so only those about the edge of a circle are measured.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, year: np.ndarray, metres: float):
        self.metres, self.left, self.low = metres, x.min() - 1, y.min()
        width, height = np.ptp(x) + 2, np.ptp(y)
        self.strip = min(metres, max(metres / 64, math.sqrt(8 * width * (height + metres) / len(x))))
        self.width = width + 1
        key = self._key(np.floor((y - self.low) / self.strip), x)
        order = np.argsort(key)
        self.key, self.x, self.y = key[order], x[order], y[order]
        self.years, self.year = np.unique(year[order], return_inverse=True)
        self.before = np.zeros((len(x) + 1, len(self.years)), np.int64)  # sites of each year before a place in the order
        np.cumsum(self.year[:, None] == np.arange(len(self.years)), axis=0, out=self.before[1:])

    def _key(self, strip: np.ndarray, x: np.ndarray) -> np.ndarray:
        return strip * self.width + np.clip(x - self.left, 0, self.width - 0.5)

    def near(self, px: np.ndarray, py: np.ndarray) -> np.ndarray:
        """Number of sites near every point, by planting year (``years``)."""
        out = np.zeros((len(px), len(self.years)), np.int64)
        own, reach = np.floor((py - self.low) / self.strip), math.ceil(self.metres / self.strip)
        for strip in (own + i for i in range(-reach, reach + 1)):
            below, above = self.low + strip * self.strip - py, self.low + (strip + 1) * self.strip - py
            half = lambda dy: np.sqrt(np.maximum(self.metres**2 - dy**2, 0))
            most, least = half(np.maximum(0, np.maximum(below, -above))), half(np.maximum(-below, above))
            place = lambda x, side: np.searchsorted(self.key, self._key(strip, x), side)
            a, d = place(px - most, "left"), place(px + most, "right")
            b, c = place(px - least, "left"), place(px + least, "right")
            b, c = np.where(least > 0, b, d), np.where(least > 0, c, d)
            out += self.before[c] - self.before[b]
            self._measure(out, px, py, a, b)
            self._measure(out, px, py, c, d)
        return out

    def _measure(self, out, px, py, start, end) -> None:
        """Add the near ones of the sites from ``start`` to ``end``, about a
        million at a time."""
        many = end - start
        total = np.cumsum(many)
        cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + 1, 1 << 20), "right"))
        for i, j in zip([0, *cuts], [*cuts, len(many)]):
            point = np.repeat(np.arange(i, j), many[i:j])
            site = np.arange(len(point)) + np.repeat(start[i:j] - (np.cumsum(many[i:j]) - many[i:j]), many[i:j])
            near = np.hypot(px[point] - self.x[site], py[point] - self.y[site]) <= self.metres
            np.add.at(out, (point[near], self.year[site[near]]), 1)


def _count_tiles(batches, metres: float):
    """(OFNS_DESC, year, planting_year, n) of rows sorted by tile, the sites of
    a tile before its points.  Points are taken as they come; only a tile's
    sites are held."""
    found, now, held, tile = Counter(), None, [], None
    for batch in batches:
        names, site, x, y, year, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2, 3, 4, 6))
        kinds = batch.column(5).dictionary_encode("encode")
        kind = kinds.indices.to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((names[1:] != names[:-1]) | (site[1:] != site[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(names)]):
            if a == b:
                continue
            if names[a] != now:
                now, held, tile = names[a], [], None
            if site[a]:
                held.append((x[a:b], y[a:b], year[a:b]))
                continue
            if held:
                tile, held = Tile(*map(np.concatenate, zip(*held)), metres), []
            if tile:
                groups, of = np.unique(kind[a:b].astype(np.int64) << 32 | year[a:b], return_inverse=True)
                sums = np.zeros((len(groups), len(tile.years)), np.int64)
                np.add.at(sums, of, tile.near(x[a:b], y[a:b]) * n[a:b, None])
                for i, j in zip(*np.nonzero(sums)):
                    key = kinds.dictionary[int(groups[i] >> 32)].as_py(), int(groups[i] & 0xFFFFFFFF), int(tile.years[j])
                    found[key] += int(sums[i, j])
    rows = [(*key, n) for key, n in found.items()]
    types = (pa.string(), pa.int32(), pa.int32(), pa.int64())
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["OFNS_DESC", "year", "planting_year", "n"])


def near_counts(
    sites: DataFrame, complaints: DataFrame, metres: float = 100.0, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pairs of a site and a complaint at most ``metres`` apart, counted per
    category and binned event time.

    Complaints are counted per point before they are projected, so a place
    with many reports is one row.  The plane is cut into tiles: a point is in
    one, and a site is listed in all that its circle can touch.  Pairs are
    counted within the tiles and never become rows.
    """
    placed = complaints.na.drop(subset=["Longitude", "Latitude", "year"])
    points = placed.groupBy("Longitude", "Latitude", "year", "OFNS_DESC").agg(F.count("*").alias("n"))
    place = F.struct(F.col("Longitude").alias("x"), F.col("Latitude").alias("y"))
    # As rows of a generator, projected coordinates are computed once and not for every use.
    at = F.inline(G.utm_ring(F.array(place), config.central_meridian)).alias("x", "y")
    side = TILE * metres
    tile = lambda x, y: (x * F.lit(1 << 32) + y).alias("tile")
    cell = lambda c: F.floor(c / side)
    around = lambda c: F.explode(F.sequence(cell(F.col(c) - metres), cell(F.col(c) + metres)))
    rows = points.select("year", "OFNS_DESC", "n", at).select(
        tile(cell(F.col("x")), cell(F.col("y"))), F.lit(False).alias("site"), "x", "y", F.col("year").cast("int"), "OFNS_DESC", "n"
    )
    known = sites.na.drop(subset=["planting_year", "x", "y"])
    listed = known.select("planting_year", "x", "y", around("x").alias("tx")).withColumn("ty", around("y")).select(
        tile(F.col("tx"), F.col("ty")), F.lit(True).alias("site"), "x", "y", F.col("planting_year").cast("int").alias("year"),
        F.lit(None).cast("string").alias("OFNS_DESC"), F.lit(1).cast("long").alias("n"),
    )
    return (
        listed.unionByName(rows).repartition("tile").sortWithinPartitions("tile", F.desc("site"))
        .mapInArrow(lambda b: _count_tiles(b, metres), "OFNS_DESC string, year int, planting_year int, n long")
        .groupBy("OFNS_DESC", _binned(config).alias("rel_year")).agg(F.sum("n").alias("crime_count"))
    )


def crime_near_sites(
    sites: DataFrame, complaints: DataFrame, metres: float = 100.0, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Complaints near sites per study category and binned event time, with
    the number of site-years behind them; 0 where there are none."""
    categories = F.explode(F.array(*map(F.lit, config.categories))).alias("OFNS_DESC")
    count = F.coalesce("crime_count", F.lit(0)).cast("long")
    return (
        site_years(sites, config).select("rel_year", "site_years", categories)
        .join(near_counts(sites, complaints, metres, config), ["OFNS_DESC", "rel_year"], "left")
        .select(
            "OFNS_DESC", F.col("rel_year").cast("int"), "site_years", count.alias("crime_count"),
            (count / F.col("site_years")).alias("crimes_per_site_year"),
        )
    )
