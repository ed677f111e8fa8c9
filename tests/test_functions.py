"""Column functions on small hand-built inputs, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostmart.functions.bands import temperature_band
from frostmart.functions.dates import date_shape, parse_mixed_date
from frostmart.functions.numbers import exact_mean, lenient_int, line_amount, money, strict_double, strict_int
from frostmart.functions.text import na_to_null


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_band_edges_and_null(spark):
    got = _one(spark, [19.9, 20.0, 27.9, 28.0, None], temperature_band, "double")
    assert got == ["< 20C", "20-28C", "20-28C", "> 28C", "> 28C"]


def test_band_custom_edges_and_null_label(spark):
    bands = lambda c: temperature_band(c, (15.0, 20.0, 28.0), ("a", "b", "c", "d"), null_label="?")
    assert _one(spark, [14.9, 15.0, 25.0, 30.0, None], bands, "double") == ["a", "b", "c", "d", "?"]


def test_band_rejects_bad_labels():
    with pytest.raises(ValueError):
        temperature_band(F.col("t"), (20.0,), ("only",))


def test_mixed_dates(spark):
    got = _one(spark, ["2026-06-02", "02/06/2026", "2026/06/02", "2/6/2026", None], parse_mixed_date)
    assert got == [dt.date(2026, 6, 2), dt.date(2026, 6, 2), None, None, None]


def test_date_shapes(spark):
    got = _one(spark, ["2026-06-02", "02/06/2026", "2/6/2026", None], date_shape)
    assert got == ["iso", "br", "outro", None]


def test_impossible_date_fails(spark):
    df = spark.createDataFrame([("31/02/2026",)], "v string")
    with pytest.raises(Exception, match="invalid date"):
        df.select(parse_mixed_date(F.col("v"))).collect()


def test_impossible_date_can_be_null(spark):
    assert _one(spark, ["31/02/2026"], lambda c: parse_mixed_date(c, on_error="null")) == [None]


def test_lenient_int(spark):
    texts = ["27", "27.0", "27.5", "x", "", " 31 ", "-2.5", "1e2", "99999999999", None]
    assert _one(spark, texts, lenient_int) == [27, 27, 28, None, None, 31, -3, 100, None, None]


def test_strict_int_rejects_decimal_text(spark):
    df = spark.createDataFrame([("2.0",)], "v string")
    with pytest.raises(Exception, match="cannot cast"):
        df.select(strict_int(F.col("v"))).collect()


def test_strict_double_rejects_decimal_comma(spark):
    df = spark.createDataFrame([("8,90",)], "v string")
    with pytest.raises(Exception, match="cannot cast"):
        df.select(strict_double(F.col("v"))).collect()


def test_strict_casts_accept_good_text(spark):
    assert _one(spark, ["3", " 4 ", None], strict_int) == [3, 4, None]
    assert _one(spark, ["8.90", "1e1", None], strict_double) == [8.9, 10.0, None]


def test_na_tokens_are_exact(spark):
    got = _one(spark, ["NA", "null", "", "na", " NA", "N/A", "#N/A N/A", "ok"], na_to_null)
    assert got == [None, None, None, "na", " NA", None, None, "ok"]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 0.01), ("a", 0.0), ("b", 1.0), ("b", 1.01), ("c", 10.0), ("c", 20.0), ("c", None), ("d", None)],
        "k string, v double",
    )
    out = dict(
        df.groupBy("k")
        .agg(exact_mean(F.sum(money(F.col("v"))), F.count("v")).alias("m"))
        .collect()
    )
    assert out == {"a": 0.01, "b": 1.01, "c": 15.0, "d": None}


def test_line_amount_is_exact(spark):
    df = spark.createDataFrame([(3, 0.1), (7, 4.35)], "u int, p double")
    got = [float(r[0]) for r in df.select(line_amount(F.col("u"), F.col("p"))).collect()]
    assert got == [0.3, 30.45]
