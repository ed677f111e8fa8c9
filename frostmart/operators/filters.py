"""Row flags and filters used in reviews of the staged sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_outliers(df: DataFrame, column: str, threshold: float, name: str) -> DataFrame:
    """Add `column > threshold` as a boolean and keep every row; NULL stays NULL."""
    return df.withColumn(name, F.col(column) > F.lit(threshold))


def filter_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose flag is true (NULL flags are not listed)."""
    return df.where(F.col(flag))


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or the empty string for a text column."""
    c = F.col(column)
    if df.schema[column].dataType.simpleString() == "string":
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where a value is NULL or empty."""
    return df.where(is_missing(df, column))


def filter_compare(
    df: DataFrame,
    column: str,
    equals: object | None = None,
    not_in: Sequence[object] | None = None,
    above: float | None = None,
) -> DataFrame:
    """Equality, NOT IN and threshold filters; NULL never passes a comparison."""
    c = F.col(column)
    cond = F.lit(True)
    if equals is not None:
        cond = cond & (c == F.lit(equals))
    if not_in is not None:
        cond = cond & ~c.isin(list(not_in))
    if above is not None:
        cond = cond & (c > F.lit(above))
    return df.where(cond)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key sort with mixed directions, NULLs last: [("a", "asc"), ("b", "desc")]."""
    order = [
        F.col(k).desc_nulls_last() if d.lower() == "desc" else F.col(k).asc_nulls_last()
        for k, d in keys
    ]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows; give an order for a repeatable result."""
    return (df.orderBy(*order) if order else df).limit(n)
