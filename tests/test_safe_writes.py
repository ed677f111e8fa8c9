"""A write that fails part way leaves the table or snapshot as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frostmart.jobs import weather
from frostmart.jobs.ingest import merge_source
from frostmart.sources.catalog import Warehouse, list_tables


def broken(df, column):
    """The rows, one of which cannot be computed."""
    return df.withColumn(column, F.when(F.rand(1) < 2, F.raise_error(F.lit("bad row")).cast(df.schema[column].dataType)))


def test_failed_overwrite_keeps_the_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(10)
    wh.overwrite(rows, "safens.numbers")
    with pytest.raises(Exception, match="bad row"):
        wh.overwrite(broken(rows, "id"), "safens.numbers")
    assert wh.table("safens.numbers").count() == 10
    assert [r.tabela for r in list_tables(spark, ["safens"], scratch).collect()] == ["numbers"]
    assert list_tables(spark, ["safens"], f"{scratch}/elsewhere").count() == 0


def test_merging_an_empty_source_removes_its_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "old"), (2, "recent")], "v int, fonte string")
    wh.overwrite(rows, "safens.merged", parts_by="fonte")
    merge_source(wh, "safens.merged", "recent", rows.where("v > 2"))
    assert [tuple(r) for r in wh.table("safens.merged").collect()] == [(1, "old")]


def test_failed_fetch_run_loads_the_weather_last_loaded(spark, small):
    weather.load_raw_weather_job(spark, small, run=1).count()
    loaded = weather.load_raw_weather_job(spark, small, run=2)
    last = spark.read.parquet(f"{small}/clima_bruto.parquet")
    assert loaded.exceptAll(last.select(loaded.columns)).count() == 0
    assert loaded.count() == last.count()
