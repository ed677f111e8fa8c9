"""Column expressions for text cells as exported by the sales systems."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostmart.config import NA_TOKENS


def na_to_null(c: Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """NULL when the cell is exactly one of the NA tokens; nothing is trimmed."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def empty_to_null(c: Column) -> Column:
    """NULL for the empty string, with no trimming."""
    return F.nullif(c, F.lit(""))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col(_quoted(name))


def null_na_tokens(df: DataFrame, tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Apply `na_to_null` to every string column, keeping names and order.

    Written as one SQL projection so that the JVM builds all the
    expressions in a single call.
    """
    token_list = ", ".join(_sql_string(t) for t in tokens)
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    exprs = [
        f"CASE WHEN {_quoted(c)} IN ({token_list}) THEN NULL ELSE {_quoted(c)} END AS {_quoted(c)}"
        if c in string_cols
        else _quoted(c)
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def coalesce_aliases(df: DataFrame, names: Sequence[str]) -> Column:
    """First present, non-empty value among alternative columns of `df`."""
    present = [n for n in names if n in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[empty_to_null(F.col(n)) for n in present])


def format_labels(pattern: str, *cols: Column) -> Column:
    """printf-style label such as zero-padded ids (`CLI%05d`)."""
    return F.format_string(pattern, *cols)
