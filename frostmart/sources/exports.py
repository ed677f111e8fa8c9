"""Readers for the sales exports.

An export is a headed, all-text table: a CSV folder as the store systems write
it, or the same content stored as Parquet. Each header layout is read on its
own: Spark binds CSV columns by position, so reading two layouts in one call
would silently swap values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostmart.config import CANONICAL_COLUMNS, NA_TOKENS
from frostmart.functions.text import coalesce_aliases, null_na_tokens
from frostmart.operators.schema import rename_by_mapping

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# Marks an unquoted empty CSV field, so that it can be told apart from a
# quoted empty string ("") when reading.
_ABSENT = "\u0000"


def read_export(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str | None = None,
    mode: str = "PERMISSIVE",
    keep_empty: bool = False,
) -> DataFrame:
    """Read one export layout as all text, keeping its header names and order.

    `fmt` is 'csv' or 'parquet'; by default it follows the path's extension.
    CSV rows with too few fields are padded with NULL; `mode` is passed to
    the CSV reader ('FAILFAST' rejects malformed rows). An empty CSV field
    is NULL; with `keep_empty` a quoted empty field (`""`) stays an empty
    string, as `csv_write` writes it. A quoted field may hold line breaks;
    each CSV file is therefore read by one task, so an export should come as
    many files of moderate size.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt is None:
        fmt = "parquet" if paths[0].rstrip("/").endswith(".parquet") else "csv"
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS).option("mode", mode)
        if keep_empty:
            reader = reader.option("nullValue", _ABSENT).option("emptyValue", "")
        df = reader.csv(paths)
    elif fmt == "parquet":
        df = spark.read.parquet(*paths)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def csv_scan_raw(df: DataFrame, na_values: Iterable[str] = NA_TOKENS) -> DataFrame:
    """All-text export with NA tokens turned into NULL; names and order kept."""
    return null_na_tokens(df, na_values)


def csv_scan_mapped(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    columns: Sequence[str] = CANONICAL_COLUMNS,
    na_values: Iterable[str] | None = NA_TOKENS,
) -> DataFrame:
    """Bind an export's columns by header name to the canonical layout.

    A mapped source column that is missing fails the job; extra source
    columns are dropped.
    """
    if na_values is not None:
        df = null_na_tokens(df, na_values)
    if mapping:
        df = rename_by_mapping(df, mapping)
    return df.select(*columns)


def csv_scan_positional(df: DataFrame, names: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Bind an export's columns to `names` by position, ignoring its header.

    This is the drift-blind read: on a reordered export it mislabels values,
    which is what the drift audit measures.
    """
    if len(df.columns) < len(names):
        raise ValueError(f"export has {len(df.columns)} columns, {len(names)} names given")
    return df.select(*[F.col(src).alias(dst) for src, dst in zip(df.columns, names)])


def csv_scan_aliases(
    sources: Sequence[DataFrame],
    aliases: Mapping[str, Sequence[str]],
    columns: Sequence[str] = CANONICAL_COLUMNS,
) -> DataFrame:
    """Read each canonical field from whichever alias header a source uses.

    For each source, a field takes the first alias column that exists and
    holds a non-empty value. Sources are stacked by name, repeats kept.
    """
    parts = [
        src.select(*[coalesce_aliases(src, aliases.get(c, (c,))).alias(c) for c in columns])
        for src in sources
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def aliases_from_mappings(
    mappings: Sequence[Mapping[str, str]], columns: Sequence[str] = CANONICAL_COLUMNS
) -> dict[str, tuple[str, ...]]:
    """Alias lists per canonical field: its own name, then each mapped name."""
    out: dict[str, list[str]] = {c: [c] for c in columns}
    for mapping in mappings:
        for src, dst in mapping.items():
            if dst in out and src not in out[dst]:
                out[dst].append(src)
    return {k: tuple(v) for k, v in out.items()}
