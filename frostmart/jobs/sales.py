"""Jobs over the sales exports: staging, marts and analyses.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected. The analyses also take a refreshed
`Warehouse` in place of the folder and then read its tables, without staging
the exports again. `late_arriving_sales` needs the exports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostmart.config import RECENT_SOURCE, RECENT_TO_CANONICAL, RECENT_WINDOW_START
from frostmart.jobs.common import customer_mart, daily_mart, flavor_mart, staged_sales, staged_weather, write_table
from frostmart.plans import analyses, city_weather, customers, heat_effect
from frostmart.plans.marts import join_weather
from frostmart.plans.staging import stage_source
from frostmart.sources.catalog import Warehouse
from frostmart.sources.inputs import InputFolder


def stage_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales: both exports cleaned, deduplicated per source, typed,
    flagged; replaces table `stg_vendas`."""
    return write_table(spark, staged_sales(spark, folder), "stg_vendas")


def stage_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged weather: typed, repeats and conflicts kept; replaces table `stg_clima`."""
    return write_table(spark, staged_weather(spark, folder), "stg_clima")


def mart_daily_store_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily store metrics with the day's weather and temperature band;
    replaces table `mart_vendas_clima`."""
    return write_table(spark, daily_mart(spark, folder), "mart_vendas_clima")


def mart_flavor_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product, flavour and temperature band;
    replaces table `mart_sabor_temperatura`."""
    return write_table(spark, flavor_mart(spark, folder), "mart_sabor_temperatura")


def mart_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: name, favourite store, purchases, revenue, ticket;
    replaces table `mart_clientes`."""
    return write_table(spark, customer_mart(spark, folder), "mart_clientes")


def sales_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged sale with its city's weather on the sale date (left join)."""
    return join_weather(staged_sales(spark, folder), staged_weather(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per city over the daily mart: the dashboard's overview."""
    return analyses.revenue_by_city(daily_mart(spark, folder))


def revenue_vs_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """One point per store-day: the day's maximum temperature against the store's revenue."""
    return analyses.revenue_vs_temperature(daily_mart(spark, folder))


def avg_revenue_by_band_store(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily revenue per store and temperature band: do stores sell more when it is hot?"""
    return analyses.avg_revenue_by_band_store(daily_mart(spark, folder))


def revenue_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per temperature band, all bands listed cold to hot even when empty."""
    return analyses.revenue_by_band(daily_mart(spark, folder))


def temperature_band_custom(
    spark: SparkSession,
    folder: str,
    edges=(15.0, 20.0, 28.0),
    labels=("< 15C", "15-20C", "20-28C", "> 28C"),
) -> DataFrame:
    """Revenue and store-days per band for configurable edges and labels (four bands by default)."""
    return analyses.revenue_by_custom_band(daily_mart(spark, folder), edges, labels)


def revenue_city_band_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """City by temperature-band revenue matrix, bands as columns cold to hot."""
    return analyses.revenue_city_band_pivot(daily_mart(spark, folder))


def top_city_on_hot_days(spark: SparkSession, folder: str) -> DataFrame:
    """The city with the most revenue in the hot band (days without weather count as hot)."""
    return analyses.top_city_on_hot_days(daily_mart(spark, folder))


def store_rank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue and by ticket per transaction, side by side."""
    return analyses.store_rank_comparison(daily_mart(spark, folder))


def customer_retention_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Part of each store's new customers who buy there again, by week of their first purchase."""
    return analyses.customer_retention_by_store(staged_sales(spark, folder))


def temperature_effect_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, slope and correlation of daily revenue on maximum temperature, ranked by slope."""
    return analyses.temperature_effect_by_store(daily_mart(spark, folder))


def hot_day_uplift_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, mean revenue of a hot day over that of a cold day."""
    return analyses.hot_day_uplift_by_store(daily_mart(spark, folder))


def sorted_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart ordered by band, then revenue descending, with each row's position."""
    return analyses.sorted_store_days(daily_mart(spark, folder))


def approx_revenue_quantiles_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of daily store revenue per band."""
    return analyses.approx_revenue_quantiles_by_band(daily_mart(spark, folder))


def top_flavors_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling product-flavour pairs by units in each temperature band."""
    return analyses.top_flavors_by_band(flavor_mart(spark, folder))


def top_flavor_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling flavour by units across bands and products."""
    return analyses.top_flavor_overall(flavor_mart(spark, folder))


def product_mix_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of units within each band: does the mix shift with heat?"""
    return analyses.product_mix_by_band(flavor_mart(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest revenue, with name, favourite store, purchases and ticket."""
    return analyses.top_customers(customer_mart(spark, folder))


def high_ticket_customers(spark: SparkSession, folder: str, threshold: float = 50.0) -> DataFrame:
    """How many customers average above the threshold per purchase, and their commonest favourite store."""
    return analyses.high_ticket_customers(customer_mart(spark, folder), threshold)


def ticket_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and average ticket per payment method."""
    return analyses.ticket_by_payment(staged_sales(spark, folder))


def average_ticket_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Average sale value per product, exact and rounded to cents."""
    return analyses.average_ticket_by_group(staged_sales(spark, folder))


def store_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per distinct identified customer in each store: where are customers loyal?"""
    return analyses.store_loyalty(staged_sales(spark, folder))


def top_flavor_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The flavour with the most units in each store, regardless of temperature."""
    return analyses.top_flavor_by_store(staged_sales(spark, folder))


def ticket_by_customer_store(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and average ticket for each customer in each store where they bought."""
    return analyses.ticket_by_customer_store(staged_sales(spark, folder))


def favorite_store_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each identified customer's store with the most purchases (not the most revenue)."""
    return analyses.favorite_store_per_customer(staged_sales(spark, folder))


def row_counts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales per store and payment method."""
    return analyses.row_counts_by_group(staged_sales(spark, folder))


def distinct_customers_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct identified customers and rows per store and day."""
    return analyses.distinct_customers_by_store_day(staged_sales(spark, folder))


def units_revenue_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Units and exact revenue per product and calendar month of the sale."""
    return analyses.units_revenue_by_group(staged_sales(spark, folder))


def value_counts_by_column(spark: SparkSession, folder: str, column: str = "genero_cliente") -> DataFrame:
    """Frequency of each customer gender value, NULL included, most frequent first."""
    from frostmart.operators.aggregates import value_counts

    out = value_counts(staged_sales(spark, folder), column)
    return out.select(column, F.col("contagem").cast("bigint"), F.col("posicao").cast("int"))


def flagged_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales with suspicious unit counts (above 50), kept for review."""
    return analyses.flagged_sales(staged_sales(spark, folder))


def unknown_payment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales whose payment method is missing or not pix, cartao or dinheiro."""
    return analyses.unknown_payment_sales(staged_sales(spark, folder))


def line_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales whose revenue differs from units times unit price at cent precision."""
    return analyses.line_revenue_check(staged_sales(spark, folder))


def missing_values_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or empty) values per staged sales column."""
    from frostmart.operators.aggregates import missing_by_column

    return missing_by_column(staged_sales(spark, folder))


def transpose_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first three staged sales in a fixed order, shown with columns as rows."""
    from frostmart.operators.ranking import transpose_preview as preview

    return preview(staged_sales(spark, folder), 3)


def store_calendar_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every store paired with every day of the sales window."""
    return analyses.store_calendar_grid(staged_sales(spark, folder))


def daily_store_revenue_with_zero_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue for every store and day of the window, zero where a store sold nothing."""
    return analyses.daily_store_revenue_with_zero_days(staged_sales(spark, folder))


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """City-days with staged sales but no weather row, which the marts count as hot."""
    return analyses.weather_coverage_gaps(staged_sales(spark, folder), staged_weather(spark, folder))


def customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids recorded under more than one name, with the name the mart keeps."""
    return analyses.customer_name_conflicts(staged_sales(spark, folder))


def store_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose sales carry more than one city spelling, each with its rows."""
    return analyses.store_city_conflicts(staged_sales(spark, folder))


def late_arriving_sales(spark: SparkSession, folder: str, window_start: str = RECENT_WINDOW_START) -> DataFrame:
    """Recent-export sales dated before the export's window, per day."""
    recent = stage_source(InputFolder(spark, folder).vendas_recentes(), RECENT_SOURCE, RECENT_TO_CANONICAL)
    return analyses.late_arriving_sales(recent, window_start)


def approx_distinct_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct identified customers per store (HyperLogLog)."""
    return analyses.approx_distinct_customers_by_store(staged_sales(spark, folder))


def heat_effect_overall(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Whether heat sells more in the whole chain, with stores, weekdays and rain taken out."""
    return heat_effect.heat_effect_overall(daily_mart(spark, source))


def customer_profiles(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """One settled name, age and gender per customer, and the empty cells these can fill."""
    return customers.customer_profiles(staged_sales(spark, source))


def city_spelling_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical name of every city text in the sales, and the sales without weather that regain it."""
    canonical = InputFolder(spark, folder).coordenadas_cidades()
    return city_weather.city_spelling_repair(staged_sales(spark, folder), staged_weather(spark, folder), canonical)


CUSTOMER_SUMMARIES = "resumo_clientes_dia"


def customers_by_period(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Distinct customers per week and month, from one stored summary per store and day.

    Writes the summaries to table `resumo_clientes_dia`. `plans.customers.distinct_customers`
    answers for any other days and stores from this table.
    """
    summaries = customers.daily_customer_summaries(staged_sales(spark, source))
    return customers.customers_by_period(write_table(spark, summaries, CUSTOMER_SUMMARIES))
