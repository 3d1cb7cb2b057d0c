"""Boundary collections in one file that many tasks read."""

import json
import os

import pytest

from sylvan.sources.json_objects import inner_objects
from sylvan.sources.responses import read_geojson


def feature(i):
    """A made-up tract; its name holds braces, quotes and line feeds."""
    ring = [[i + 0.25 * j, 40.5] for j in range(1 + i % 7 * 20)]
    shape = {"type": "Polygon", "coordinates": [ring]} if i % 3 else {"coordinates": [[ring], [ring]], "type": "MultiPolygon"}
    name = ["plain", 'a "}{" b', "{{{", "}}\\", "\n}\\\"{", "Çédille } 道"][i % 6]
    out = {"type": "Feature", "properties": {"NAME": name, "GEOID": f"{i:011}", "AREALAND": i, "more": {"deep": [{"x": name}]}}}
    return {"geometry": None if i % 11 == 0 else shape, **out}


@pytest.mark.parametrize("part_bytes, indent", [(2_500, 1), (10_000_000, None)])
def test_one_file_in_many_parts(spark, scratch_dir, part_bytes, indent):
    """Parts begin inside texts and shapes, and some lie wholly within one shape."""
    features = [feature(i) for i in range(40)]
    about = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x}"}}}
    for county, own in (("005", features[:35]), ("047", features[35:]), ("061", [])):
        with open(os.path.join(scratch_dir, f"tracts_{county}.json"), "w") as f:
            json.dump({**about, "features": own}, f, indent=indent, ensure_ascii=False)
            f.write("\n")
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set(keys[0], part_bytes)
        spark.conf.set(keys[1], 0)
        texts = [json.loads(r.record) for r in inner_objects(spark, scratch_dir).collect()]
        rows = {r.GEOID: r for r in read_geojson(spark, scratch_dir).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    by_id = lambda f: f.get("properties", {}).get("GEOID", "")
    assert sorted(texts, key=by_id) == [about["crs"]] * 3 + features
    assert len(rows) == len(features)
    for i, f in enumerate(features):
        r = rows[f"{i:011}"]
        assert (r.AREALAND, r.AREAWATER, r.borough) == (i, None, "Bronx" if i < 35 else "Brooklyn")
        if f["geometry"] is None:
            assert r.geometry is None
        else:
            parts = f["geometry"]["coordinates"] if i % 3 == 0 else [f["geometry"]["coordinates"]]
            assert [[[list(v) for v in ring] for ring in part] for part in r.geometry.parts] == parts
