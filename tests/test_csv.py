"""One large CSV file read in many parts."""

import csv
import os
import random

import pytest
from pyspark.sql.types import StructType

from sylvan.sources.csv import csv_records, ends_open, read_csv


def test_open_quotes():
    assert not ends_open('a,"b",c', False) and ends_open('a,"b', False) and ends_open('a,"b""', False)
    assert not ends_open('5" pipe,b', False) and not ends_open('end",x', True) and ends_open('end","x', True)
    assert ends_open("text", True) and ends_open('"" text', True) and not ends_open('"" text"', True)
    assert not ends_open('"' * 100_000, False) and ends_open('"' * 100_001, False)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_cross_part_borders(spark, scratch_dir, end):
    """Commas, quotes and line feeds in texts, some longer than a part; made up."""
    rng = random.Random(9)
    bits = ["a", "b c", ",", '"', "\n", "\n\n", '""', "é", " ", "\r\n", '",', ',"']
    rows = [(str(i), "".join(rng.choice(bits) for _ in range(rng.choice([0, 3, 60]))), 'x" y' if i % 50 == 0 else "z") for i in range(3000)]
    rows[700] = ("700", "line, \"one\"\n" * 3000, "z")
    os.makedirs(scratch_dir, exist_ok=True)
    for name, part in (("a.csv", rows[:2000]), ("b.csv", rows[2000:])):
        with open(os.path.join(scratch_dir, name), "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows([("id", "some text", "kind"), *part])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000b")
    try:
        assert csv_records(spark, scratch_dir).rdd.getNumPartitions() > 10
        found = read_csv(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0].asDict().keys() == {"id", "some text", "kind"}
    assert sorted((r[0], r[1] or "", r[2]) for r in found) == sorted(rows)


def test_a_filter_on_fields_does_not_parse_a_record_again(spark, scratch_dir):
    """Also with short, empty and junk fields, which are null."""
    os.makedirs(scratch_dir, exist_ok=True)
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as f:
        f.write('id,kind,size\n1,a,2.5\n1,a,2.5\n2,"b, c",junk\n3,,7\n4\n')
    schema = StructType().add("id", "long").add("size", "double").add("kind", "string")
    rows = read_csv(spark, scratch_dir, schema=schema)
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, 2.5, "a"), (1, 2.5, "a"), (2, None, "b, c"), (3, 7.0, None), (4, None, None)]
    some = rows.filter("size BETWEEN 1 AND 9 AND kind IN ('a', 'b')").select("id", "size")
    assert some._jdf.queryExecution().executedPlan().toString().count("from_csv(") == 1
    assert sorted(map(tuple, some.collect())) == [(1, 2.5), (1, 2.5)]
