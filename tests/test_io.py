"""Reading and writing exports, catalog tables and drift checks with real files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frostmart.config import CANONICAL_COLUMNS, RECENT_COLUMNS, RECENT_TO_CANONICAL
from frostmart.operators.schema import apply_schema_drift, drift_audit, rename_by_mapping, schema_diff
from frostmart.sources.catalog import Warehouse, list_tables, table_row_counts
from frostmart.sources.exports import csv_scan_mapped, csv_scan_positional, csv_scan_raw, read_export


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_read_keeps_text_and_nulls_tokens(spark, scratch):
    path = f"{scratch}/hist/part.csv"
    write_text(path, 'a,b,c\n"x, y",NA, São \n"say ""hi""",,na\n')
    df = csv_scan_raw(read_export(spark, f"{scratch}/hist"))
    assert df.columns == ["a", "b", "c"]
    assert [tuple(r) for r in df.collect()] == [("x, y", None, " São "), ('say "hi"', None, "na")]


def test_mapped_versus_positional_read(spark, scratch):
    header = ",".join(RECENT_COLUMNS)
    values = ",".join(f"v_{c}" for c in RECENT_COLUMNS)
    write_text(f"{scratch}/rec/part.csv", f"{header}\n{values}\n")
    raw = read_export(spark, f"{scratch}/rec")
    mapped = csv_scan_mapped(raw, RECENT_TO_CANONICAL).first()
    positional = csv_scan_positional(raw).first()
    assert mapped["data_venda"] == "v_dt_venda"
    assert positional["data_venda"] == "v_id_cliente"
    audit = {r.coluna_canonica: r for r in drift_audit(raw, "rec", RECENT_TO_CANONICAL, CANONICAL_COLUMNS).collect()}
    assert audit["data_venda"].coluna_por_posicao == "id_cliente"
    assert audit["data_venda"].linhas_divergentes == 1


def test_missing_mapped_column_fails(spark):
    df = spark.createDataFrame([("x",)], "id_cliente string")
    with pytest.raises(Exception):
        csv_scan_mapped(df, RECENT_TO_CANONICAL).collect()


def test_renames_are_simultaneous(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int")
    assert rename_by_mapping(df, {"x": "y", "y": "z"}).columns == ["y", "z"]


def test_drift_then_rename_is_identity(spark):
    schema = ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
    df = spark.createDataFrame([tuple(f"{c}1" for c in CANONICAL_COLUMNS), tuple([None] * 13)], schema)
    drifted = apply_schema_drift(df, RECENT_TO_CANONICAL, RECENT_COLUMNS)
    assert drifted.columns == list(RECENT_COLUMNS)
    back = csv_scan_mapped(drifted, RECENT_TO_CANONICAL, na_values=None)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_schema_diff(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1, 2)], "y int, z int")
    assert sorted(tuple(r) for r in schema_diff(spark, a, b, "a", "b").collect()) == [("x", "a"), ("z", "b")]
    assert schema_diff(spark, a, a, "a", "b").count() == 0


def test_overwrite_is_idempotent_and_listed(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    wh.overwrite(df, "testns.numbers")
    wh.overwrite(df, "testns.numbers")
    assert wh.table("testns.numbers").count() == 5
    listed = [tuple(r) for r in list_tables(spark, ["testns"]).collect()]
    assert listed == [("testns", "numbers", 1)]
    counts = [tuple(r) for r in table_row_counts(spark, ["testns"]).collect()]
    assert counts == [("testns", "numbers", 5)]
