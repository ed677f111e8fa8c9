"""Estimates and models over staged sales: heavy hitters, robust anomaly
scores, customer segments and a revenue forecast from weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostmart.functions.numbers import as_double, money_sum
from frostmart.operators.sketches import heavy_hitters
from frostmart.session import checkpointed



def approx_top_flavor_pairs(sales: DataFrame, share: float = 0.05, epsilon: float = 0.0025) -> DataFrame:
    """Product-flavour pairs holding at least `share` of all units, estimated
    from mergeable per-partition summaries instead of an exact grouping."""
    hits = heavy_hitters(sales, ["produto", "sabor"], "unidades_vendidas", share, epsilon)
    return hits.select("produto", "sabor", F.col("estimativa").cast("double").alias("unidades_aprox"))


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per store and day; rows with a NULL store or date are left out."""
    known = sales.where(F.col("loja_id").isNotNull() & F.col("data_venda").isNotNull())
    return known.groupBy("loja_id", "data_venda").agg(
        as_double(money_sum(F.col("receita_brl"))).alias("receita_total_brl")
    )


def store_day_anomalies(sales: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Store-days whose revenue is far from the store's median day.

    score = (revenue - median) / (1.4826 * MAD), NULL when the MAD is 0.
    Medians are exact and computed over each store's days (a bounded group).
    """
    daily = daily_store_revenue(sales)
    per_store = Window.partitionBy("loja_id")
    with_median = daily.withColumn("mediana_brl", F.median("receita_total_brl").over(per_store))
    with_mad = with_median.withColumn(
        "_mad",
        F.median(F.abs(F.col("receita_total_brl") - F.col("mediana_brl"))).over(per_store),
    )
    score = F.when(
        F.col("_mad") != 0,
        (F.col("receita_total_brl") - F.col("mediana_brl")) / (F.lit(1.4826) * F.col("_mad")),
    )
    scored = with_mad.withColumn("score", score)
    return scored.where(F.abs(F.col("score")) > threshold).select(
        "loja_id", "data_venda", "receita_total_brl", "mediana_brl", "score"
    )


def customer_features(sales: DataFrame) -> DataFrame:
    """Purchase frequency, spending, ticket and loyalty per identified customer."""
    identified = sales.where(F.col("cliente_id").isNotNull())
    per_store = identified.groupBy("cliente_id", "loja_id").agg(
        F.count(F.lit(1)).alias("_n"), money_sum(F.col("receita_brl")).alias("_r"), F.count("receita_brl").alias("_nr")
    )
    per_customer = per_store.groupBy("cliente_id").agg(
        F.sum("_n").alias("compras"),
        F.sum("_r").alias("_r"),
        F.sum("_nr").alias("_nr"),
        F.max("_n").alias("_fav"),
        F.count(F.lit(1)).alias("lojas_distintas"),
    )
    return per_customer.select(
        "cliente_id",
        F.col("compras").cast("bigint"),
        as_double(F.col("_r")).alias("receita_total_brl"),
        F.round(F.try_divide(F.col("_r"), F.col("_nr").cast("decimal(20,0)")), 2).cast("double").alias("ticket_medio_brl"),
        F.col("lojas_distintas").cast("bigint"),
        (F.col("_fav") / F.col("compras")).alias("fidelidade_loja"),
    )


def customer_segments(sales: DataFrame) -> DataFrame:
    """Rule-based segments on frequency, spending, ticket and store loyalty.

    Thresholds are the quartiles of the customer base (approximate quantile
    summaries, three numbers per feature brought to the driver):
    'campeao' (frequent and high spending), 'fiel' (frequent, one store),
    'ticket_alto' (large purchases), 'ocasional' (rare), else 'regular'.
    """
    # Checkpointed so that the quantiles and the labels read one computation.
    feats = checkpointed(customer_features(sales))
    q = feats.agg(
        F.percentile_approx("compras", [0.25, 0.5, 0.75], 10000).alias("c"),
        F.percentile_approx("receita_total_brl", [0.75], 10000).alias("r"),
        F.percentile_approx("ticket_medio_brl", [0.75], 10000).alias("t"),
    ).first()
    if q["c"] is None:
        c25 = c50 = c75 = r75 = t75 = 0.0
    else:
        c25, c50, c75 = (float(v) for v in q["c"])
        r75, t75 = float(q["r"][0]), float(q["t"][0] if q["t"] else 0.0)
    segment = (
        F.when((F.col("compras") >= c75) & (F.col("receita_total_brl") >= r75), F.lit("campeao"))
        .when((F.col("compras") >= c50) & (F.col("fidelidade_loja") >= 0.8), F.lit("fiel"))
        .when(F.col("ticket_medio_brl") >= t75, F.lit("ticket_alto"))
        .when(F.col("compras") <= c25, F.lit("ocasional"))
        .otherwise(F.lit("regular"))
    )
    return feats.withColumn("segmento", segment)


def sales_dimensions(sales: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stores (with their commonest city), customers and the product catalog
    (with price ranges), derived from staged sales for synthetic generation."""
    stores = (
        sales.where(F.col("loja_id").isNotNull() & F.col("cidade").isNotNull())
        .groupBy("loja_id")
        .agg(F.mode("cidade", True).alias("cidade"))
    )
    customers = (
        sales.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(
            F.min("nome_cliente").alias("nome_cliente"),
            F.max("idade_cliente").alias("idade_cliente"),
            F.min("genero_cliente").alias("genero_cliente"),
        )
    )
    catalog = (
        sales.where(F.col("preco_unitario").isNotNull())
        .groupBy("produto", "sabor")
        .agg(F.min("preco_unitario").alias("preco_min"), F.max("preco_unitario").alias("preco_max"))
    )
    return stores, customers, catalog
