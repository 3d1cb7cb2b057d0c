"""Distributed reader for ESRI shapefile folders (``.shp``, ``.shx``, ``.dbf``,
optional ``.prj``), as a Python data source.

A folder may hold one or more shapefile sets.  The planner reads only the
headers: the ``.shx`` index length gives each set's record count, and the
records are split into ranges, one input partition each.  Executors then
read just their range: offsets from ``.shx``, shapes from ``.shp`` and the
fixed-width attribute rows from ``.dbf``, so no file is ever read whole by
one task and no row passes through the driver.  The folder is a path that all
executors see, or the address of a store, such as ``s3://`` or ``hdfs://``;
ranges are read from it directly.

Rows carry ``record`` (the 1-based record number), ``source`` (the set's base
name), every ``.dbf`` field (numbers as double or bigint, text as string,
deleted rows skipped; text is space-padded in the format, so trailing spaces
are trimmed and blank text reads as null; the ``.cpg`` file names its encoding) and ``geometry`` in the library's
struct form.  Polygon
rings are grouped into parts by winding: a clockwise ring starts a part, a
counter-clockwise ring is a hole of the part before it.  The ``.prj`` text is
checked: geographic WGS84 and UTM zone 18N (WGS84) are accepted and named in
``crs``; any other system is refused rather than misread.
"""

from __future__ import annotations

import codecs
import os
import struct

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sylvan.functions.geometry import GEOMETRY_TYPE

_KINDS = {0: None, 1: "Point", 3: "LineString", 5: "Polygon", 8: "MultiPoint",
          11: "Point", 13: "LineString", 15: "Polygon", 18: "MultiPoint",
          21: "Point", 23: "LineString", 25: "Polygon", 28: "MultiPoint"}


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system that holds ``folder``, a path or an address such as
    ``s3://bucket/blocks``, and the folder's path there."""
    return FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), os.path.abspath(folder))


def _exists(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type == FileType.File


def _sets(fs: FileSystem, folder: str) -> list[str]:
    names = {f.path for f in fs.get_file_info(FileSelector(folder))}
    return sorted(f[:-4] for f in names if f.lower().endswith(".shp") and f[:-4] + ".shx" in names)


def crs_of(fs: FileSystem, base: str) -> str:
    """EPSG name of a set's ``.prj``; refuses systems the study cannot use."""
    prj = base + ".prj"
    if not _exists(fs, prj):
        return "EPSG:4326"
    with fs.open_input_file(prj) as f:
        text = f.read().decode("latin-1").upper()
    if "PROJCS" not in text and ("WGS_1984" in text or "WGS 84" in text or "WGS84" in text):
        return "EPSG:4326"
    if "UTM" in text and ("ZONE_18N" in text or "ZONE 18N" in text) and ("WGS" in text):
        return "EPSG:32618"
    raise ValueError(f"unsupported coordinate system in {prj}")


def text_encoding(fs: FileSystem, base: str) -> str:
    """Encoding of a set's texts by its ``.cpg`` file, Latin-1 without one.
    The file holds a name such as ``UTF-8`` or the number of a code page."""
    cpg = base + ".cpg"
    if not _exists(fs, cpg):
        return "latin-1"
    with fs.open_input_file(cpg) as f:
        name = f.read().decode("latin-1").strip()
    number = name.upper().removeprefix("ANSI").strip()
    return codecs.lookup({"88591": "latin-1"}.get(number, f"cp{number}") if number.isdigit() else name).name


def _dbf_fields(fs: FileSystem, base: str, encoding: str):
    with fs.open_input_file(base + ".dbf") as f:
        head = f.read(32)
        n_rec, head_len, rec_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00")[0].decode(encoding, "replace").strip()
            fields.append((name, chr(d[11]), d[16], d[17]))
    return n_rec, head_len, rec_len, fields


def _field_type(kind: str, decimals: int):
    if kind in ("N", "F"):
        return LongType() if decimals == 0 and kind == "N" else DoubleType()
    return StringType()


def _convert(raw: bytes, kind: str, decimals: int, encoding: str):
    text = raw.decode(encoding, "replace").strip()
    if kind in ("N", "F"):
        if not text or text.startswith("*"):
            return None
        try:
            return int(text) if (kind == "N" and decimals == 0) else float(text)
        except ValueError:
            return None
    return text if text else None


def _ring_area2(pts):
    s = 0.0
    for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
        s += x1 * y2 - x2 * y1
    return s


def _shape(content: bytes):
    if len(content) < 4:
        return None
    stype = struct.unpack("<i", content[:4])[0]
    kind = _KINDS.get(stype)
    if kind is None:
        return None
    if kind == "Point":
        x, y = struct.unpack("<2d", content[4:20])
        return (kind, [[[(x, y)]]])
    if kind == "MultiPoint":
        n = struct.unpack("<i", content[36:40])[0]
        xy = struct.unpack(f"<{2 * n}d", content[40:40 + 16 * n])
        return (kind, [[[(xy[2 * i], xy[2 * i + 1])]] for i in range(n)])
    n_parts, n_pts = struct.unpack("<2i", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts])) + [n_pts]
    off = 44 + 4 * n_parts
    xy = struct.unpack(f"<{2 * n_pts}d", content[off:off + 16 * n_pts])
    rings = [[(xy[2 * i], xy[2 * i + 1]) for i in range(starts[k], starts[k + 1])] for k in range(n_parts)]
    if kind == "LineString":
        return ("LineString" if len(rings) == 1 else "MultiLineString", [[r] for r in rings])
    parts: list[list] = []
    for r in rings:
        if _ring_area2(r) <= 0 or not parts:  # clockwise: an outer ring
            parts.append([r])
        else:
            parts[-1].append(r)
    return ("Polygon" if len(parts) == 1 else "MultiPolygon", parts)


class _Range(InputPartition):
    def __init__(self, base: str, first: int, last: int):
        self.base, self.first, self.last = base, first, last


class ShapefileReader(DataSourceReader):
    def __init__(self, folder: str, rows_per_partition: int, schema: StructType):
        self.folder, self.rows_per_partition, self.schema = folder, rows_per_partition, schema

    def partitions(self):
        out = []
        fs, folder = _store(self.folder)
        for base in _sets(fs, folder):
            crs_of(fs, base)
            n = (fs.get_file_info(base + ".shx").size - 100) // 8
            for first in range(0, n, self.rows_per_partition):
                out.append(_Range(base, first, min(n, first + self.rows_per_partition)))
        return out or [_Range("", 0, 0)]

    def read(self, partition: _Range):
        if partition.last <= partition.first:
            return
        base, fs = partition.base, _store(self.folder)[0]
        crs, encoding = crs_of(fs, base), text_encoding(fs, base)
        n_rec, head_len, rec_len, fields = _dbf_fields(fs, base, encoding)
        wanted = [f.name for f in self.schema.fields]
        with (
            fs.open_input_file(base + ".shx") as shx,
            fs.open_input_file(base + ".shp") as shp,
            fs.open_input_file(base + ".dbf") as dbf,
        ):
            shx.seek(100 + 8 * partition.first)
            index = shx.read(8 * (partition.last - partition.first))
            dbf.seek(head_len + rec_len * partition.first)
            for i in range(partition.last - partition.first):
                offset, length = struct.unpack(">2i", index[8 * i:8 * i + 8])
                shp.seek(2 * offset + 8)
                geom = _shape(shp.read(2 * length))
                rec = dbf.read(rec_len) if partition.first + i < n_rec else b""
                if rec[:1] == b"*":
                    continue
                attrs, pos = {}, 1
                for name, kind, width, dec in fields:
                    attrs[name] = _convert(rec[pos:pos + width], kind, dec, encoding) if rec else None
                    pos += width
                values = {
                    "record": partition.first + i + 1,
                    "source": os.path.basename(base),
                    "crs": crs,
                    "geometry": None if geom is None else {"kind": geom[0], "parts": geom[1]},
                    **attrs,
                }
                yield tuple(values.get(n) for n in wanted)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").option("path", folder).load()``;
    option ``rowsPerPartition`` (default 50000) sizes the input partitions."""

    @classmethod
    def name(cls):
        return "shapefile"

    def _folder(self) -> str:
        return self.options.get("path")

    def schema(self):
        fs, folder = _store(self._folder())
        fields = [
            StructField("record", LongType()),
            StructField("source", StringType()),
            StructField("crs", StringType()),
        ]
        seen = set()
        for base in _sets(fs, folder):
            for name, kind, _, dec in _dbf_fields(fs, base, text_encoding(fs, base))[3]:
                if name not in seen:
                    seen.add(name)
                    fields.append(StructField(name, _field_type(kind, dec)))
        fields.append(StructField("geometry", GEOMETRY_TYPE))
        return StructType(fields)

    def reader(self, schema: StructType):
        return ShapefileReader(self._folder(), int(self.options.get("rowsPerPartition", 50000)), schema)


def read_shapefile(spark, folder: str, rows_per_partition: int = 50000):
    """Read a shapefile folder as a DataFrame (see the module notes)."""
    spark.dataSource.register(ShapefileDataSource)
    return (
        spark.read.format("shapefile")
        .option("path", folder)
        .option("rowsPerPartition", rows_per_partition)
        .load()
    )
