"""Grouped counts, sums, profiles and reshaping of aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostmart.functions.numbers import as_double, money_mean, money_sum


def count_rows(df: DataFrame, keys: Sequence[str] = (), name: str = "linhas") -> DataFrame:
    """Global or grouped row count; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.countDistinct(column).alias(name))


def group_sum(
    df: DataFrame,
    keys: Sequence[str | Column],
    units: str | None = "unidades_vendidas",
    revenue: str | None = "receita_brl",
    units_name: str = "unidades_vendidas",
    revenue_name: str = "receita_total_brl",
) -> DataFrame:
    """Sum units (as bigint) and revenue (exactly, as double) by keys."""
    aggs = []
    if units:
        aggs.append(F.sum(units).cast("bigint").alias(units_name))
    if revenue:
        aggs.append(as_double(money_sum(F.col(revenue))).alias(revenue_name))
    return df.groupBy(*keys).agg(*aggs)


def group_money_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "receita_brl",
    name: str = "ticket_medio_brl",
    count_name: str | None = "transacoes",
) -> DataFrame:
    """Mean of non-NULL money per group, exact and rounded to cents."""
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(money_mean(F.col(column)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def value_counts(df: DataFrame, column: str, count_name: str = "contagem") -> DataFrame:
    """Frequency of each value, NULL included, with a 1-based rank.

    Most frequent first; ties by value ascending with NULL last. The column
    may have many distinct values, so positions come from a distributed sort.
    """
    from frostmart.operators.ranking import with_sorted_position

    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return with_sorted_position(
        counts, [F.col(count_name).desc(), F.col(column).asc_nulls_last()], "posicao"
    ).select(column, count_name, "posicao")


def label_totals(
    df: DataFrame,
    label_column: Column,
    labels: Sequence[str],
    value: str,
    value_name: str,
    count_name: str | None = None,
    zero_when_present: bool = True,
    position_name: str = "posicao",
    label_name: str = "faixa_temperatura",
) -> DataFrame:
    """Totals for a fixed list of labels, in the given order, in one pass.

    Every label gets a row. A label with no rows has a NULL total (and a zero
    count); a label whose rows hold only NULL values totals 0 when
    `zero_when_present`. Computed as conditional sums of one aggregation, so
    no join against the label list is needed.
    """
    label_column = label_column.alias("_label")
    base = df.select(label_column, F.col(value).alias("_v"))
    aggs = []
    for i, label in enumerate(labels):
        hit = F.col("_label") == F.lit(label)
        aggs.append(money_sum(F.when(hit, F.col("_v"))).alias(f"s{i}"))
        aggs.append(F.count_if(hit).alias(f"n{i}"))
    totals = base.agg(*aggs)
    entries = []
    for i, label in enumerate(labels):
        total = F.col(f"s{i}")
        if zero_when_present:
            total = F.when(F.col(f"n{i}") > 0, F.coalesce(total, F.lit(0).cast("decimal(28,4)")))
        fields = [
            F.lit(i + 1).cast("int").alias(position_name),
            F.lit(label).alias(label_name),
            as_double(total).alias(value_name),
        ]
        if count_name:
            fields.append(F.col(f"n{i}").cast("bigint").alias(count_name))
        entries.append(F.struct(*fields))
    return totals.select(F.inline(F.array(*entries)))


def missing_by_column(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is NULL or, for text, empty.

    One aggregation over the table; white space alone is not missing.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.simpleString() == "string":
            missing = missing | (c == F.lit(""))
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("coluna"),
            F.col(f"m{i}").cast("bigint").alias("faltando"),
            F.col("_total").cast("bigint").alias("total"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def pivot_sum(
    df: DataFrame, index: str, column: str, values: Sequence[str], measure: str
) -> DataFrame:
    """Cross-tab of exact money sums with a fixed column order.

    Rows with a NULL index or column value are left out; an absent cell is
    NULL, a cell of only NULL values is 0.
    """
    base = df.where(F.col(index).isNotNull() & F.col(column).isNotNull())
    aggs = []
    for v in values:
        hit = F.col(column) == F.lit(v)
        total = money_sum(F.when(hit, F.col(measure)))
        aggs.append(
            as_double(F.when(F.count_if(hit) > 0, F.coalesce(total, F.lit(0).cast("decimal(28,4)")))).alias(v)
        )
    return base.groupBy(index).agg(*aggs)


def group_any_value(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """One non-NULL value per group, chosen deterministically (the least)."""
    return df.groupBy(*keys).agg(F.min(column).alias(name or column))
