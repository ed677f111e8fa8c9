"""Staging: clean and type the raw sales and weather tables.

Sales staging runs in this order: bind each source to the canonical names,
null the NA tokens, remove exact repeats within each source (on the raw
text, before typing), append the sources, then type and flag. A row present
in both sources therefore survives twice, as does one sale written with two
date formats.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostmart.config import (
    CANONICAL_COLUMNS,
    HISTORICAL_SOURCE,
    NA_TOKENS,
    RECENT_SOURCE,
    RECENT_TO_CANONICAL,
    SUSPICIOUS_UNITS_ABOVE,
)
from frostmart.functions.dates import parse_mixed_date, strict_iso_date
from frostmart.functions.numbers import lenient_int, strict_double, strict_int
from frostmart.operators.sets import dedup_exact, union_sources
from frostmart.sources.exports import csv_scan_mapped

STAGED_SALES_COLUMNS = CANONICAL_COLUMNS + ("unidades_suspeitas",)


def canonical_sales(
    raw: DataFrame,
    mapping: Mapping[str, str] | None = None,
    na_values: Iterable[str] = NA_TOKENS,
) -> DataFrame:
    """One source bound by name to the canonical text layout, NA tokens NULL."""
    return csv_scan_mapped(raw, mapping, CANONICAL_COLUMNS, na_values)


def type_sales(
    df: DataFrame,
    suspicious_above: int = SUSPICIOUS_UNITS_ABOVE,
    on_bad_date: str = "fail",
) -> DataFrame:
    """Type canonical sales text and add the suspicious-units flag.

    Dates: ISO or day-first by shape, other shapes NULL, impossible dates
    fail. Age: lenient integer. Units, price and revenue: strict casts that
    fail the job on bad text. Other texts are unchanged.
    """
    typed = df.select(
        parse_mixed_date(F.col("data_venda"), on_bad_date).alias("data_venda"),
        "loja_id",
        "cidade",
        "cliente_id",
        "nome_cliente",
        lenient_int(F.col("idade_cliente")).alias("idade_cliente"),
        "genero_cliente",
        "produto",
        "sabor",
        strict_int(F.col("unidades_vendidas"), "unidades_vendidas").alias("unidades_vendidas"),
        strict_double(F.col("preco_unitario"), "preco_unitario").alias("preco_unitario"),
        strict_double(F.col("receita_brl"), "receita_brl").alias("receita_brl"),
        "forma_pagamento",
    )
    return typed.withColumn(
        "unidades_suspeitas", F.col("unidades_vendidas") > F.lit(suspicious_above)
    )


def stage_sales(
    historico: DataFrame,
    recentes: DataFrame,
    dedup: str = "per_source",
    recent_mapping: Mapping[str, str] = RECENT_TO_CANONICAL,
) -> DataFrame:
    """Staged sales (`stg_vendas`) from the two raw exports."""
    sources = [canonical_sales(historico), canonical_sales(recentes, recent_mapping)]
    return type_sales(union_sources(sources, dedup))


def stage_source(
    raw: DataFrame, source_name: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """One source staged on its own, tagged with its name in `fonte`."""
    staged = type_sales(dedup_exact(canonical_sales(raw, mapping)))
    return staged.withColumn("fonte", F.lit(source_name))


def stage_sales_by_source(historico: DataFrame, recentes: DataFrame) -> DataFrame:
    """Staged sales carrying their source, for source-wise refreshes."""
    return stage_source(historico, HISTORICAL_SOURCE).unionByName(
        stage_source(recentes, RECENT_SOURCE, RECENT_TO_CANONICAL)
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """Staged weather (`stg_clima`): typed, with no dedup and no filter.

    The date text is cast strictly; a bad value fails the job.
    """
    return raw.select(
        F.col("cidade").cast("string").alias("cidade"),
        strict_iso_date(F.col("data").cast("string")).alias("data"),
        F.col("temp_max_c").cast("double").alias("temp_max_c"),
        F.col("temp_min_c").cast("double").alias("temp_min_c"),
        F.col("precipitacao_mm").cast("double").alias("precipitacao_mm"),
    )
