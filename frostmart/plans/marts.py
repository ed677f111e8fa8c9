"""Marts: daily store metrics with weather, flavour by band, customers.

The weather side (cities x days) is joined to the sales fact with a left
equi-join on city and date. It is small, so Spark's size-checked planner
broadcasts it (`spark.sql.autoBroadcastJoinThreshold`); beyond that size the
join falls back to a sort-merge join, where adaptive execution splits skewed
city-days. Repeated weather rows multiply the sales they match, exactly as
the join states; `weather_key_conflicts` reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostmart.config import TEMPERATURE_EDGES, TEMPERATURE_LABELS
from frostmart.functions.bands import temperature_band
from frostmart.functions.numbers import as_double, exact_mean, money_sum

WEATHER_VALUES = ("temp_max_c", "temp_min_c", "precipitacao_mm")
DAILY_KEYS = ("data_venda", "loja_id", "cidade") + WEATHER_VALUES

MART_DAILY_COLUMNS = (
    "data_venda",
    "loja_id",
    "cidade",
    "qtd_transacoes",
    "clientes_distintos",
    "unidades_vendidas",
    "receita_total_brl",
    "ticket_medio_brl",
    "temp_max_c",
    "temp_min_c",
    "precipitacao_mm",
    "faixa_temperatura",
)


def join_weather(
    sales: DataFrame,
    weather: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    labels: Sequence[str] = TEMPERATURE_LABELS,
) -> DataFrame:
    """Left-join each sale to every weather row of its city and date, add the band.

    City text matches exactly (case and spaces matter); sales with a NULL
    date or city keep NULL weather and, by default, fall in the hot band.
    """
    values = [c for c in WEATHER_VALUES if c in weather.columns]
    w = weather.select(
        F.col("cidade").alias("_w_cidade"),
        F.col("data").alias("_w_data"),
        *values,
    )
    cond = (F.col("cidade") == F.col("_w_cidade")) & (F.col("data_venda") == F.col("_w_data"))
    joined = sales.join(w, cond, "left").drop("_w_cidade", "_w_data")
    return joined.withColumn(
        "faixa_temperatura", temperature_band(F.col("temp_max_c"), edges, labels)
    )


def mart_daily_store_weather(
    sales: DataFrame,
    weather: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    labels: Sequence[str] = TEMPERATURE_LABELS,
) -> DataFrame:
    """`mart_vendas_clima`: one row per store-day and weather row.

    Transactions, distinct identified customers, units, exact revenue and
    average ticket, with the day's weather and band. Days without sales have
    no row; suspicious units are included.
    """
    sold = sales.groupBy("data_venda", "loja_id", "cidade").agg(
        F.count(F.lit(1)).alias("_vendas"),
        F.countDistinct("cliente_id").alias("clientes_distintos"),
        F.sum("unidades_vendidas").alias("_unidades"),
        money_sum(F.col("receita_brl")).alias("_receita"),
        F.count("receita_brl").alias("_n_receita"),
    )
    return store_days_with_weather(sold, weather, edges, labels)


def store_days_with_weather(
    sold: DataFrame,
    weather: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    labels: Sequence[str] = TEMPERATURE_LABELS,
) -> DataFrame:
    """The daily mart from sales summed up per date, store and city."""
    # Each repeat of a weather row counts the sales once more.
    w = weather.groupBy(F.col("cidade").alias("_w_cidade"), F.col("data").alias("_w_data"), *WEATHER_VALUES).agg(
        F.count(F.lit(1)).alias("_vezes")
    )
    cond = (F.col("cidade") == F.col("_w_cidade")) & (F.col("data_venda") == F.col("_w_data"))
    times = F.coalesce("_vezes", F.lit(1))
    return sold.join(w, cond, "left").select(
        "data_venda",
        "loja_id",
        "cidade",
        (F.col("_vendas") * times).cast("bigint").alias("qtd_transacoes"),
        F.col("clientes_distintos").cast("bigint").alias("clientes_distintos"),
        (F.col("_unidades") * times).cast("bigint").alias("unidades_vendidas"),
        as_double(F.col("_receita") * times).alias("receita_total_brl"),
        exact_mean(F.col("_receita"), F.col("_n_receita")).alias("ticket_medio_brl"),
        *WEATHER_VALUES,
        temperature_band(F.col("temp_max_c"), edges, labels).alias("faixa_temperatura"),
    )


def mart_flavor_temperature(
    sales: DataFrame,
    weather: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    labels: Sequence[str] = TEMPERATURE_LABELS,
) -> DataFrame:
    """`mart_sabor_temperatura`: units and exact revenue per product, flavour and band."""
    slim = sales.select("data_venda", "cidade", "produto", "sabor", "unidades_vendidas", "receita_brl")
    joined = join_weather(slim, weather.select("cidade", "data", "temp_max_c"), edges, labels)
    grouped = joined.groupBy("produto", "sabor", "faixa_temperatura").agg(
        F.sum("unidades_vendidas").cast("bigint").alias("unidades_vendidas"),
        as_double(money_sum(F.col("receita_brl"))).alias("receita_total_brl"),
    )
    return grouped.select(
        "produto", "sabor", "faixa_temperatura", "unidades_vendidas", "receita_total_brl"
    )


# Stands in for a NULL store id inside `mode`, which skips NULLs; it sorts
# after every real id, so a NULL store only wins a strict majority.
_NULL_STORE = "\U0010ffff"


def mart_customers(sales: DataFrame) -> DataFrame:
    """`mart_clientes`: one row per identified customer over all stores.

    Name: the least non-NULL name. Favourite store: the most frequent store
    (deterministic `mode`, ties to the least id, NULL store last). Purchases,
    exact revenue and average ticket cover every store. One aggregation: the
    per-customer store counts live in a map bounded by the number of stores,
    merged map-side, so the walk-in customer holding a tenth of all rows
    costs one partial row per input partition.
    """
    identified = sales.where(F.col("cliente_id").isNotNull())
    per_customer = identified.groupBy("cliente_id").agg(
        F.min("nome_cliente").alias("nome_cliente"),
        F.mode(F.coalesce(F.col("loja_id"), F.lit(_NULL_STORE)), True).alias("_fav"),
        F.count(F.lit(1)).alias("_compras"),
        money_sum(F.col("receita_brl")).alias("_receita"),
        F.count("receita_brl").alias("_n_receita"),
    )
    return per_customer.select(
        "cliente_id",
        "nome_cliente",
        F.nullif(F.col("_fav"), F.lit(_NULL_STORE)).alias("loja_favorita"),
        F.col("_compras").cast("bigint").alias("qtd_compras"),
        as_double(F.col("_receita")).alias("receita_total_brl"),
        exact_mean(F.col("_receita"), F.col("_n_receita")).alias("ticket_medio_brl"),
    )
