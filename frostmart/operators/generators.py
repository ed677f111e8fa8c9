"""Seeded synthetic customers and sales of any size.

Draws come from `keyed_draw` (a hash of seed, salt and key), so the same
inputs give the same rows on any cluster. Lookups into dimension tables are
joins on a dense index, never lists brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostmart.config import CANONICAL_COLUMNS, SALES_WINDOW_END, SALES_WINDOW_START
from frostmart.operators.joins import broadcast_if_small
from frostmart.operators.ranking import with_sorted_position
from frostmart.operators.synthetic import keyed_draw

# Payment methods with their weights (out of 10).
PAYMENT_WEIGHTS: tuple[tuple[str, int], ...] = (("pix", 5), ("cartao", 4), ("dinheiro", 1))

# Syllables that invented names are put together from.
SYLLABLES = ("ba", "ce", "di", "fu", "go", "la", "me", "ni", "ro", "su", "ta", "ve", "xi", "zo")


def _pick(draw: Column, size: int) -> Column:
    return (F.floor(draw * F.lit(size)) + 1).cast("bigint")


def generate_customers(
    spark: SparkSession,
    n: int,
    seed: int,
    syllables: Sequence[str] = SYLLABLES,
) -> DataFrame:
    """n customers, numbered from 1: id, an invented first name of two syllables and
    surname of three, age 16 to 72, gender F/M/Outro 48/48/4."""
    number = F.col("id") + 1
    draw = lambda salt: keyed_draw(seed, salt, number.cast("string"))
    syllable = lambda salt: F.element_at(F.array(*map(F.lit, syllables)), _pick(draw(salt), len(syllables)).cast("int"))
    name = lambda part, length: F.initcap(F.concat(*[syllable(f"{part}{i}") for i in range(length)]))
    gender = F.when(draw("gender") < 0.48, "F").when(draw("gender") < 0.96, "M").otherwise("Outro")
    return spark.range(n).select(
        F.format_string("CLI%05d", number).alias("cliente_id"),
        F.concat_ws(" ", name("first", 2), name("last", 3)).alias("nome_cliente"),
        (F.lit(16) + F.floor(draw("age") * 57)).cast("int").alias("idade_cliente"),
        gender.alias("genero_cliente"),
    )


def generate_sales(
    stores: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    seed: int,
    start: str = SALES_WINDOW_START,
    end: str = SALES_WINDOW_END,
    min_per_day: int = 6,
    max_per_day: int = 14,
) -> DataFrame:
    """Synthetic sales in the canonical text layout.

    `stores` has loja_id and cidade; `customers` cliente_id, nome_cliente,
    idade_cliente, genero_cliente; `catalog` produto, sabor, preco_min and
    preco_max. Every store gets min..max sales per day of the window, each
    with a customer, a catalog item, 1 to 5 units, a price uniform in the
    item's range (two decimals), revenue = units x price, and a payment
    method weighted 5/4/1.
    """
    cust = with_sorted_position(customers, [F.col("cliente_id").asc_nulls_last()], "_c")
    items = with_sorted_position(catalog, [F.col("produto").asc_nulls_last(), F.col("sabor").asc_nulls_last()], "_p")
    n_cust, n_items = cust.count(), items.count()
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    store_days = stores.select("loja_id", "cidade", F.explode(days).alias("_dia"))
    day_key = F.concat_ws(":", "loja_id", F.col("_dia").cast("string"))
    span = max_per_day - min_per_day + 1
    count = (F.lit(min_per_day) + F.floor(keyed_draw(seed, "count", day_key) * span)).cast("int")
    lines = store_days.select("loja_id", "cidade", "_dia", F.explode(F.sequence(F.lit(1), count)).alias("_k"))
    key = F.concat_ws(":", "loja_id", F.col("_dia").cast("string"), F.col("_k").cast("string"))
    pay = keyed_draw(seed, "pay", key) * 10
    payment = None
    acc = 0
    for method, weight in PAYMENT_WEIGHTS:
        acc += weight
        payment = F.when(pay < acc, method) if payment is None else payment.when(pay < acc, method)
    drawn = lines.select(
        "loja_id",
        "cidade",
        "_dia",
        _pick(keyed_draw(seed, "customer", key), n_cust).alias("_c"),
        _pick(keyed_draw(seed, "item", key), n_items).alias("_p"),
        (F.lit(1) + F.floor(keyed_draw(seed, "units", key) * 5)).cast("int").alias("_u"),
        keyed_draw(seed, "price", key).alias("_q"),
        payment.otherwise(PAYMENT_WEIGHTS[-1][0]).alias("forma_pagamento"),
    )
    joined = drawn.join(cust, "_c").join(broadcast_if_small(items), "_p")
    price = F.round(
        F.col("preco_min").cast("decimal(18,2)")
        + F.col("_q").cast("decimal(18,6)") * (F.col("preco_max") - F.col("preco_min")).cast("decimal(18,2)"),
        2,
    ).cast("decimal(18,2)")
    out = joined.select(
        F.col("_dia").cast("string").alias("data_venda"),
        "loja_id",
        "cidade",
        "cliente_id",
        "nome_cliente",
        F.col("idade_cliente").cast("string").alias("idade_cliente"),
        "genero_cliente",
        "produto",
        "sabor",
        F.col("_u").cast("string").alias("unidades_vendidas"),
        price.cast("string").alias("preco_unitario"),
        (F.col("_u").cast("decimal(18,0)") * price).cast("decimal(18,2)").cast("string").alias("receita_brl"),
        "forma_pagamento",
    )
    return out.select(*CANONICAL_COLUMNS)
