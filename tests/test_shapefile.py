"""A shapefile written byte by byte, read through the address of a store."""

import os
import struct

from sylvan.sources.shapefile import read_shapefile


def test_store_address_and_text_encoding(spark, scratch_dir):
    """Two made-up points with names outside Latin-1."""
    names, points = ["Łódź 東京", "Ωmega"], [(1.5, 2.5), (-3.0, 4.0)]
    base = os.path.join(scratch_dir, "blocks")
    head = lambda words: struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, 1, *[0.0] * 8)
    shapes = [struct.pack("<i2d", 1, *p) for p in points]
    with open(base + ".shp", "wb") as f:
        f.write(head(50 + 14 * 2) + b"".join(struct.pack(">2i", i + 1, 10) + s for i, s in enumerate(shapes)))
    with open(base + ".shx", "wb") as f:
        f.write(head(50 + 4 * 2) + b"".join(struct.pack(">2i", 50 + 14 * i, 10) for i in range(2)))
    with open(base + ".dbf", "wb") as f:
        f.write(struct.pack("<4BIHH20x", 3, 124, 1, 1, 2, 65, 31) + struct.pack("<11sc4xBB14x", b"name", b"C", 30, 0) + b"\r")
        f.write(b"".join(b" " + n.encode().ljust(30) for n in names))
    with open(base + ".cpg", "w") as f:
        f.write("UTF-8\n")
    for folder in (scratch_dir, f"file://{scratch_dir}"):
        found = read_shapefile(spark, folder, rows_per_partition=1)
        rows = {r["name"]: r.geometry.parts[0][0][0] for r in found.collect()}
        assert {n: tuple(p) for n, p in rows.items()} == dict(zip(names, points))
