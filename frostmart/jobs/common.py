"""Shared building blocks of the jobs: staged tables and marts.

They come either from a folder of exports, which is staged anew, or from a
`Warehouse` that a refresh has filled, whose tables are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostmart.plans.marts import mart_customers, mart_daily_store_weather, mart_flavor_temperature
from frostmart.plans.staging import stage_sales, stage_weather
from frostmart.plans.warehouse import MART_CUSTOMERS, MART_DAILY, MART_FLAVOR, STG_SALES, STG_WEATHER
from frostmart.session import shared_folder
from frostmart.sources.catalog import Warehouse
from frostmart.sources.inputs import InputFolder


def job_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse the jobs write to, below the cluster's shared folder."""
    return Warehouse(spark, f"{shared_folder(spark)}/warehouse")


def job_output(spark: SparkSession, name: str) -> str:
    """A fixed output folder of a job below the shared folder; reruns replace it."""
    return f"{shared_folder(spark)}/outputs/{name}"


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace warehouse table `name` with `df` and return the written table."""
    wh = job_warehouse(spark)
    return wh.table(wh.overwrite(df, name))


def staged_sales(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table(STG_SALES)
    inputs = InputFolder(spark, source)
    return stage_sales(inputs.vendas_historico(), inputs.vendas_recentes())


def staged_weather(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table(STG_WEATHER)
    return stage_weather(InputFolder(spark, source).clima_bruto())


def daily_mart(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table(MART_DAILY)
    return mart_daily_store_weather(staged_sales(spark, source), staged_weather(spark, source))


def flavor_mart(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table(MART_FLAVOR)
    return mart_flavor_temperature(staged_sales(spark, source), staged_weather(spark, source))


def customer_mart(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table(MART_CUSTOMERS)
    return mart_customers(staged_sales(spark, source))
