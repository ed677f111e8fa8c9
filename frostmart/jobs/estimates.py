"""Jobs that estimate, score, segment and forecast from staged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostmart.jobs.common import staged_sales, staged_weather
from frostmart.operators import generators
from frostmart.plans import estimates
from frostmart.plans.forecast import revenue_forecast
from frostmart.session import checkpointed


def approx_top_flavor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter product-flavour pairs by units (at least 5% of all units)."""
    return estimates.approx_top_flavor_pairs(staged_sales(spark, folder))


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days with a robust revenue score beyond 3.5."""
    return estimates.store_day_anomalies(staged_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Identified customers with their features and segment."""
    return estimates.customer_segments(staged_sales(spark, folder))


def revenue_forecast_from_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily store revenue from 2026-08-01 on, trained on earlier days."""
    return revenue_forecast(staged_sales(spark, folder), staged_weather(spark, folder))


def generate_customers(spark: SparkSession, folder: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Synthetic customers, as many as the staged sales identify unless `n` is given."""
    if n is None:
        n = staged_sales(spark, folder).select(F.countDistinct("cliente_id")).first()[0]
    return generators.generate_customers(spark, n, seed)


def generate_sales(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic sales for every store and day of the window, drawn from the
    stores, customers and catalog found in the staged sales."""
    stores, customers, catalog = estimates.sales_dimensions(checkpointed(staged_sales(spark, folder)))
    return generators.generate_sales(stores, customers, catalog, seed)
