"""Marts refreshed day by day equal those of a full refresh, and untouched days keep their files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frostmart.plans.incremental import refresh_marts
from frostmart.plans.marts import mart_customers, mart_daily_store_weather, mart_flavor_temperature
from frostmart.plans.warehouse import MART_CUSTOMERS, MART_DAILY, MART_FLAVOR
from frostmart.sources.catalog import Warehouse

SALES = (
    "data_venda string, loja_id string, cidade string, cliente_id string, nome_cliente string, produto string, "
    "sabor string, unidades_vendidas int, receita_brl double"
)
WEATHER = "cidade string, data string, temp_max_c double, temp_min_c double, precipitacao_mm double"


def made_up_sales(days):
    rows = [
        (f"2026-06-{d:02d}", f"L{i % 3}", "A" if i % 3 else "B", f"C{i * d % 7}", f"N{i % 4}", "Pote", f"S{i % 2}", i, i * 1.15)
        for d in days for i in range(12)
    ]
    return rows + [(None, None, None, "C1", None, "Pote", None, 1, None), ("2026-06-02", None, "A", None, None, "Pote", "S1", 2, 3.0)]


def frames(spark, sales, weather):
    return (
        spark.createDataFrame(sales, SALES).withColumn("data_venda", F.to_date("data_venda")),
        spark.createDataFrame(weather, WEATHER).withColumn("data", F.to_date("data")),
    )


def content(df):
    return sorted(map(str, (tuple(r) for r in df.select(sorted(df.columns)).collect())))


def check(wh, sales, weather):
    for name, full in (
        (MART_DAILY, mart_daily_store_weather(sales, weather)), (MART_FLAVOR, mart_flavor_temperature(sales, weather)),
        (MART_CUSTOMERS, mart_customers(sales)),
    ):
        assert content(wh.table(name)) == content(full), name


def day_files(scratch):
    return {p.parent.name: p for p in Path(scratch, "default.db").glob(f"{MART_DAILY}-*/*/*.parquet")}


def test_changed_days_alone_are_rewritten(spark, scratch):
    rows = made_up_sales(range(1, 6))
    sky = [(c, f"2026-06-{d:02d}", 18.0 + 3 * d, 10.0, 0.0) for c in "AB" for d in range(1, 7)]
    wh = Warehouse(spark, scratch)
    first = frames(spark, rows, sky)
    states = {str(r.data_venda): r for r in refresh_marts(wh, *first).collect()}
    check(wh, *first)
    assert {r.situacao for r in states.values()} == {"nova"} and "None" in states
    files = day_files(scratch)

    # Day 1 gets a sale, 2 loses one, 3 gets other weather, 5 loses all, 6 is new, and 4 stays.
    late = [*[r for r in rows if r[0] != "2026-06-05"], ("2026-06-01", "L9", "A", "C9", "N", "Pote", "S0", 1, 2.0), *made_up_sales([6])[:12]]
    late.remove(("2026-06-02", None, "A", None, None, "Pote", "S1", 2, 3.0))
    second = frames(spark, late, [(c, d, t + 20 if d.endswith("03") else t, low, rain) for c, d, t, low, rain in sky])
    states = {str(r.data_venda): r for r in refresh_marts(wh, *second).collect()}
    check(wh, *second)
    assert {k: r.situacao for k, r in states.items()} == {
        "2026-06-01": "alterada", "2026-06-02": "alterada", "2026-06-03": "alterada", "2026-06-04": "igual", "2026-06-06": "nova", "None": "igual",
    }
    assert states["2026-06-06"].linhas_antes == 0 and states["2026-06-06"].receita_antes_brl is None
    assert states["2026-06-01"].linhas_depois == states["2026-06-01"].linhas_antes + 1
    now = day_files(scratch)
    assert {day for day in files if now.get(day) == files[day]} == {"_part=2026-06-04", "_part=none"}

    assert {r.situacao for r in refresh_marts(wh, *second).collect()} == {"igual"} and day_files(scratch) == now
    refresh_marts(Warehouse(spark, scratch), *first)
    check(wh, *first)


def test_failed_refresh_keeps_all_marts(spark, scratch):
    wh = Warehouse(spark, scratch)
    sales, weather = frames(spark, made_up_sales([1, 2]), [("A", "2026-06-01", 20.0, 10.0, 0.0)])
    refresh_marts(wh, sales, weather)
    bad = sales.withColumn("nome_cliente", F.when(F.col("cliente_id") == "C1", F.raise_error(F.lit("bad row")).cast("string")))
    with pytest.raises(Exception, match="bad row"):
        refresh_marts(wh, bad, weather)
    check(wh, sales, weather)
