"""Tables published together, two warehouses side by side, and refreshes that fail."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from frostmart.sources.catalog import TableMissingError, Warehouse


def test_two_warehouses_keep_their_rows(spark, scratch):
    a, b = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    a.overwrite(spark.range(3), "pubns.x")
    b.overwrite(spark.range(7), "pubns.x")
    assert (a.table("pubns.x").count(), b.table("pubns.x").count()) == (3, 7)
    assert spark.table("pubns.x").count() == 7
    a.register()
    assert spark.table("pubns.x").count() == 3
    with pytest.raises(TableMissingError, match="pubns.y"):
        a.table("pubns.y")


def test_failed_publication_changes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.range(3), "pubns.x")
    files = sorted(Path(scratch).rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), wh.publication() as new:
        assert new.write(spark.range(9), "pubns.x").count() == 9
        assert Warehouse(spark, scratch).table("pubns.x").count() == 3
        new.write(spark.range(9), "pubns.z")
        1 / 0
    assert sorted(Path(scratch).rglob("*.parquet")) == files
    assert Warehouse(spark, scratch).names(["pubns"]) == [("pubns", "x")]


def test_own_earlier_versions_go_and_others_stay(spark, scratch):
    folders = lambda: len(list(Path(scratch, "pubns.db").glob("x-*")))
    first = Warehouse(spark, scratch)
    for _ in range(3):
        first.overwrite(spark.range(3), "pubns.x")
    assert folders() == 1
    Warehouse(spark, scratch).overwrite(spark.range(4), "pubns.x")
    assert folders() == 2 and first.table("pubns.x").count() == 4


def test_parts_not_replaced_keep_their_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([("2026-06-01", 1), ("2026-06-02", 2), (None, 3)], "day string, v int")
    wh.overwrite(rows.withColumn("day", F.to_date("day")), "pubns.days", parts_by="day")
    before = {p for p in Path(scratch).rglob("*.parquet") if "=2026-06-02" in str(p)}
    changed = spark.createDataFrame([("2026-06-01", 10)], "day string, v int").withColumn("day", F.to_date("day"))
    with wh.publication() as new:
        new.write(changed, "pubns.days", parts_by="day", replaced=["2026-06-01", "none"])
    assert sorted((str(r.day), r.v) for r in wh.table("pubns.days").collect()) == [("2026-06-01", 10), ("2026-06-02", 2)]
    assert {p for p in Path(scratch).rglob("*.parquet") if "=2026-06-02" in str(p)} == before
