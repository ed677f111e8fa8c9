"""Physical plans: the sales path stays in the JVM, weather is broadcast,
filters reach the scan, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest

from frostmart.jobs import ingest, sales, weather
from frostmart.jobs.common import customer_mart, daily_mart, flavor_mart, staged_sales
from frostmart.operators.sets import dedup_exact, dedup_rare_repeats
from tests.compare import diff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        staged_sales,
        daily_mart,
        flavor_mart,
        customer_mart,
        sales.avg_revenue_by_band_store,
        sales.temperature_effect_by_store,
        sales.store_loyalty,
    ],
)
def test_sales_path_has_no_python(spark, small, build):
    text = plan(build(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_weather_join_is_broadcast(spark, small):
    text = plan(daily_mart(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_marts_have_no_window_over_sales(spark, small):
    for df in (daily_mart(spark, small), customer_mart(spark, small)):
        assert "Window" not in plan(df)


def test_repeats_are_gathered_after_the_shuffle(spark):
    """No task holds the distinct rows of a whole input split."""
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "a")], "`x.y` string, z string")
    unique = dedup_exact(rows)
    below_the_shuffle = plan(unique).rpartition("Exchange")[2]
    assert "Aggregate" not in below_the_shuffle
    assert sorted(map(str, map(tuple, unique.collect()))) == ["('a', None)", "('b', 'a')", "(None, 'a')"]


@pytest.mark.parametrize("build", [
    ingest.dedup_reconciliation_job,
    sales.high_ticket_customers,
    sales.missing_values_by_column,
    sales.top_customers,
    sales.transpose_preview,
    ingest.union_sources_job,
    sales.row_counts_by_group,
    sales.store_calendar_grid,
    sales.store_city_conflicts,
    customer_mart,
    staged_sales,
])
def test_no_task_gathers_the_distinct_sales_of_its_input(spark, small, build):
    scans = [part.partition("FileScan")[0] for part in plan(build(spark, small)).split("Exchange") if "FileScan" in part]
    assert scans and not any(re.search(r"Aggregate\(keys=\[\w", part) for part in scans)


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_rare_repeats_are_removed_like_all_others(spark, most_repeated):
    rows = [("a", None), ("a", None), (None, "a"), (None, None), (None, None), ("b", "c"), ("b", "c"), ("b", "c"), ("c", "b")]
    df = spark.createDataFrame(rows, "x string, `y z` string")
    unique = dedup_rare_repeats(df, most_repeated)
    assert unique.columns == df.columns
    assert sorted(map(str, unique.collect())) == sorted(map(str, dedup_exact(df).collect()))


def test_sales_without_copies_are_not_shuffled(spark, small):
    raw = spark.read.parquet(f"{small}/vendas_historico.parquet")
    alone = plan(dedup_rare_repeats(raw)).partition("Aggregate")[0]
    assert "LeftAnti" in alone and "Exchange hashpartitioning" not in alone


def test_rows_are_compared_as_one_value(spark):
    """A key per column takes about twice the time on wide tables."""
    unique = dedup_exact(spark.createDataFrame([("a", None, 1)], "x string, y string, z int"))
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan(unique))
    assert keys and not any("," in key for key in keys)
    assert unique.dtypes == [("x", "string"), ("y", "string"), ("z", "int")]


def test_daily_sales_are_summed_before_they_meet_the_weather(spark, small):
    above_the_join = plan(daily_mart(spark, small)).partition("BroadcastHashJoin")[0]
    assert "Aggregate" not in above_the_join


def test_run_filter_is_pushed_to_the_scan(spark, small):
    text = plan(weather.geocode_cities_job(spark, small))
    assert "PushedFilters: [IsNotNull(execucao), EqualTo(execucao,3)]" in text


def test_results_do_not_depend_on_partition_count(spark, small):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = daily_mart(spark, small)
        one_rows = [tuple(r) for r in one.collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = daily_mart(spark, small)
        many_rows = [tuple(r) for r in many.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff(one.columns, one_rows, many.columns, many_rows)
    # Exact money: identical doubles, not merely close ones.
    assert sorted(map(str, one_rows)) == sorted(map(str, many_rows))


def test_staged_sales_scan_reads_only_sales_columns(spark, small):
    text = plan(staged_sales(spark, small).select("loja_id"))
    assert "vendas_historico.parquet" in text and "clima_bruto" not in text


def test_mart_totals_equal_staged_totals_with_unique_weather(spark, small):
    from pyspark.sql import functions as F

    from frostmart.jobs.common import staged_weather
    from frostmart.plans.marts import mart_customers, mart_daily_store_weather, mart_flavor_temperature

    sales = staged_sales(spark, small)
    weather = staged_weather(spark, small).dropDuplicates(["cidade", "data"])

    def totals(df, units="unidades_vendidas", revenue="receita_total_brl"):
        row = df.agg(F.sum(units).alias("u"), F.sum(F.col(revenue).cast("decimal(28,2)")).alias("r")).first()
        return row["u"], row["r"]

    staged = totals(sales, revenue="receita_brl")
    assert totals(mart_daily_store_weather(sales, weather)) == staged
    assert totals(mart_flavor_temperature(sales, weather)) == staged
    identified = sales.where(F.col("cliente_id").isNotNull())
    customers = mart_customers(sales).agg(
        F.sum("qtd_compras").alias("n"), F.sum(F.col("receita_total_brl").cast("decimal(28,2)")).alias("r")
    ).first()
    expected = identified.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("receita_brl").cast("decimal(28,2)")).alias("r")).first()
    assert (customers["n"], customers["r"]) == (expected["n"], expected["r"])
