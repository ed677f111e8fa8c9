"""What is known about customers: one settled profile each, and distinct counts over any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("nome_cliente", "idade_cliente", "genero_cliente")

#: Buckets of a customer summary as a power of two: a standard error of about 1.6 %, in 4 kB at most.
SUMMARY_SIZE = 12


def customer_profiles(sales: DataFrame) -> DataFrame:
    """One name, age and gender per customer: each the value on most of their sales, the least of equals.

    `celulas_vazias` counts empty cells of the three on the customer's sales,
    and `celulas_preenchiveis` those that the profile can fill. Rows are counted
    per customer and value before they meet, so a customer with very many sales is no burden.
    """
    per_value = sales.where("cliente_id is not null").groupBy("cliente_id", *PROFILE_COLUMNS).agg(F.count("*").alias("linhas"))
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("coluna"),
            (F.col(c).cast("string") if c != "idade_cliente" else F.lit(None).cast("string")).alias("texto"),
            (F.col(c) if c == "idade_cliente" else F.lit(None).cast("int")).alias("numero"),
        )
        for c in PROFILE_COLUMNS
    ])
    counted = per_value.select("cliente_id", "linhas", F.inline(cells)).groupBy("cliente_id", "coluna", "texto", "numero").agg(
        F.sum("linhas").alias("linhas")
    )
    empty = F.col("texto").isNull() & F.col("numero").isNull()
    settled = counted.groupBy("cliente_id", "coluna").agg(
        F.min(F.when(~empty, F.struct((-F.col("linhas")).alias("vezes"), "texto", "numero"))).alias("valor"),
        F.sum("linhas").alias("linhas"),
        F.coalesce(F.sum(F.when(empty, F.col("linhas"))), F.lit(0)).alias("vazias"),
    )
    value = lambda c, kind: F.max(F.when(F.col("coluna") == c, F.col(f"valor.{kind}"))).alias(c)
    return settled.groupBy("cliente_id").agg(
        value("nome_cliente", "texto"),
        value("idade_cliente", "numero"),
        value("genero_cliente", "texto"),
        F.max("linhas").alias("linhas"),
        F.sum("vazias").alias("celulas_vazias"),
        F.coalesce(F.sum(F.when(F.col("valor").isNotNull(), F.col("vazias"))), F.lit(0)).cast("bigint").alias("celulas_preenchiveis"),
    )


def daily_customer_summaries(sales: DataFrame) -> DataFrame:
    """(data_venda, loja_id, clientes): a sketch of the customers of each store and day.

    Daily counts can't be added up, as customers come again. Sketches can be
    merged over any days and stores, and a customer then counts once.
    """
    return sales.dropna(subset=["data_venda", "loja_id"]).groupBy("data_venda", "loja_id").agg(
        F.hll_sketch_agg("cliente_id", F.lit(SUMMARY_SIZE)).alias("clientes")
    )


def distinct_customers(summaries: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Estimated distinct customers (`clientes_aprox`) of the stores and days that `summaries` holds, per `by`.

    Filter the summaries first for a range of days or a set of stores.
    """
    merged = F.hll_sketch_estimate(F.hll_union_agg("clientes"))
    return summaries.groupBy(*by).agg(F.coalesce(merged, F.lit(0)).cast("double").alias("clientes_aprox"))


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct customers per week and month, per store and for all stores together (`loja_id` null)."""
    parts = []
    for period, unit in (("semana", "week"), ("mes", "month")):
        start = F.trunc("data_venda", unit).alias("inicio")
        for store in (F.col("loja_id"), F.lit(None).cast("string").alias("loja_id")):
            dated = summaries.select(start, store, "clientes")
            parts.append(distinct_customers(dated, ["inicio", "loja_id"]).select(F.lit(period).alias("periodo"), "inicio", "loja_id", "clientes_aprox"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
