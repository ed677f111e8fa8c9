"""Loading the raw layer and rebuilding the whole warehouse.

`refresh_warehouse` is one Spark application that rebuilds three raw, two
staging and three mart tables. They are published together: a rerun with the
same inputs leaves every table unchanged, and a failed one leaves the earlier
tables. Staging and marts read back the tables just written, so each layer is
computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostmart.config import HISTORICAL_SOURCE, HOT_LABEL, RECENT_SOURCE
from frostmart.functions.numbers import as_double, money_total_sum
from frostmart.plans.marts import mart_customers, mart_daily_store_weather, mart_flavor_temperature
from frostmart.plans.staging import stage_sales, stage_weather
from frostmart.sources.catalog import Warehouse
from frostmart.sources.exports import csv_scan_raw
from frostmart.sources.snapshot import read_snapshot, write_snapshot
from frostmart.sources.weather_api import WeatherPayloadError, live_weather_rows, run_failures

RAW_HISTORICAL = f"raw.{HISTORICAL_SOURCE}"
RAW_RECENT = f"raw.{RECENT_SOURCE}"
RAW_WEATHER = "raw.clima"
STG_SALES = "stg_vendas"
STG_WEATHER = "stg_clima"
MART_DAILY = "mart_vendas_clima"
MART_FLAVOR = "mart_sabor_temperatura"
MART_CUSTOMERS = "mart_clientes"

WAREHOUSE_TABLES = (
    RAW_HISTORICAL,
    RAW_RECENT,
    RAW_WEATHER,
    STG_SALES,
    STG_WEATHER,
    MART_DAILY,
    MART_FLAVOR,
    MART_CUSTOMERS,
)


def load_raw_sales(wh: Warehouse, historico: DataFrame, recentes: DataFrame) -> DataFrame:
    """Write both exports as raw text tables (NA tokens NULL, nothing else changed).

    Returns one row per source: its name, rows and header in source order.
    """
    with wh.publication() as new:
        parts = [
            new.write(csv_scan_raw(df), f"raw.{name}").agg(
                F.lit(name).alias("fonte"),
                F.count(F.lit(1)).cast("bigint").alias("linhas"),
                F.lit(",".join(df.columns)).alias("colunas"),
            )
            for name, df in ((HISTORICAL_SOURCE, historico), (RECENT_SOURCE, recentes))
        ]
    return parts[0].unionByName(parts[1])


@dataclass
class WeatherLoad:
    """Outcome of loading raw weather for one fetch run."""

    run: int
    source: str  # 'api' or 'snapshot'
    table: str


def weather_to_load(responses: DataFrame, snapshot_path: str, run: int) -> tuple[str, DataFrame]:
    """Source and rows of one fetch run's weather.

    If every request of the run was answered with status 200, these are the
    rows of its bodies ('api'); a body without daily arrays, or with unequal
    ones, is an error. If any request failed, they are those of the last good
    snapshot ('snapshot'); a missing snapshot is an error.
    """
    requests, failed = run_failures(responses, run)
    if requests == 0:
        raise ValueError(f"no weather requests stored for run {run}")
    if failed:
        return "snapshot", read_snapshot(responses.sparkSession, snapshot_path)
    return "api", live_weather_rows(responses, run)


def load_raw_weather(
    wh: Warehouse, responses: DataFrame, snapshot_path: str, run: int
) -> WeatherLoad:
    """Load `raw.clima` with `weather_to_load`; live rows become the snapshot once they are written."""
    source, rows = weather_to_load(responses, snapshot_path, run)
    with wh.publication() as new:
        written = new.write(rows, RAW_WEATHER)
        if source == "api":
            write_snapshot(written, snapshot_path)
    return WeatherLoad(run, source, wh.qualified(RAW_WEATHER))


def table_counts(wh: Warehouse, tables=WAREHOUSE_TABLES) -> DataFrame:
    """Row count of each named table, in the given order."""
    parts = [
        wh.table(t).agg(F.lit(t).alias("tabela"), F.count(F.lit(1)).cast("bigint").alias("linhas"))
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(
    spark: SparkSession,
    wh: Warehouse,
    historico: DataFrame,
    recentes: DataFrame,
    weather_responses: DataFrame,
    snapshot_path: str,
    run: int,
) -> DataFrame:
    """Rebuild raw, staging and marts; return the rows of each written table.

    Live weather becomes the snapshot when all tables are written, just before they are shown.
    """
    source, rows = weather_to_load(weather_responses, snapshot_path, run)
    with wh.publication() as new:
        historical = new.write(csv_scan_raw(historico), RAW_HISTORICAL)
        recent = new.write(csv_scan_raw(recentes), RAW_RECENT)
        raw_weather = new.write(rows, RAW_WEATHER)
        sales = new.write(stage_sales(historical, recent), STG_SALES)
        weather = new.write(stage_weather(raw_weather), STG_WEATHER)
        new.write(mart_daily_store_weather(sales, weather), MART_DAILY)
        new.write(mart_flavor_temperature(sales, weather), MART_FLAVOR)
        new.write(mart_customers(sales), MART_CUSTOMERS)
        if source == "api":
            write_snapshot(raw_weather, snapshot_path)
    return table_counts(wh)


def refresh_per_run(
    wh: Warehouse, historico: DataFrame, recentes: DataFrame, weather_responses: DataFrame, snapshot_path: str
) -> DataFrame:
    """Refresh one lasting warehouse with every stored weather fetch, oldest first.

    One row per fetch (`execucao`): where its weather came from ('api',
    'snapshot', or 'erro' when the payload was unusable and all tables stayed
    as they were), and, as they stand after it, the rows of `raw.clima` and the revenue on hot days. Both are
    null until a refresh has succeeded.
    """
    spark = wh.spark
    report = []
    for (run,) in weather_responses.select("execucao").distinct().orderBy("execucao").collect():
        try:
            refresh_warehouse(spark, wh, historico, recentes, weather_responses, snapshot_path, run).show(truncate=False)
            source = "snapshot" if run_failures(weather_responses, run)[1] else "api"
        except WeatherPayloadError:
            source = "erro"
        loaded = wh.qualified(RAW_WEATHER) in wh.manifest()[1]
        hot = F.col("faixa_temperatura") == HOT_LABEL
        report.append((
            run, source,
            wh.table(RAW_WEATHER).count() if loaded else None,
            wh.table(MART_DAILY).where(hot).agg(as_double(money_total_sum(F.col("receita_total_brl")))).first()[0] if loaded else None,
        ))
    return spark.createDataFrame(report, "execucao int, fonte string, linhas_clima bigint, receita_quente_brl double")


def warehouse_revenue_audit(wh: Warehouse) -> DataFrame:
    """Sale lines and revenue of each layer, as its tables were written, and how far the revenue is from staging's.

    Shows where rows and money are lost or counted twice. The flavour mart
    keeps no count of lines.
    """
    amount = F.col("receita_brl").cast("decimal(18,4)")
    raw = wh.table(RAW_HISTORICAL).select(amount.alias("valor")).unionByName(
        wh.table(RAW_RECENT).select(F.col("vl_total").cast("decimal(18,4)").alias("valor"))
    )
    one, none = F.lit(1), F.lit(None).cast("bigint")
    total = F.col("receita_total_brl").cast("decimal(18,4)")
    layers = [
        ("raw", raw.select(one.alias("linhas"), "valor")),
        (STG_SALES, wh.table(STG_SALES).select(one.alias("linhas"), amount.alias("valor"))),
        (MART_DAILY, wh.table(MART_DAILY).select(F.col("qtd_transacoes").alias("linhas"), total.alias("valor"))),
        (MART_FLAVOR, wh.table(MART_FLAVOR).select(none.alias("linhas"), total.alias("valor"))),
        (MART_CUSTOMERS, wh.table(MART_CUSTOMERS).select(F.col("qtd_compras").alias("linhas"), total.alias("valor"))),
    ]
    parts = [
        df.agg(
            F.lit(i).alias("ordem"), F.lit(name).alias("camada"),
            (F.lit(None) if name == MART_FLAVOR else F.coalesce(F.sum("linhas"), F.lit(0))).cast("bigint").alias("linhas"),
            F.sum("valor").alias("valor"),
        )
        for i, (name, df) in enumerate(layers)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    staged = F.max(F.when(F.col("camada") == STG_SALES, F.col("valor"))).over(Window.partitionBy(F.lit(0)))  # five rows
    cents = lambda c: as_double(F.round(c, 2))
    return found.select(
        "camada", "linhas", cents(F.col("valor")).alias("receita_total_brl"), cents(F.col("valor") - staged).alias("diferenca_brl")
    )
