"""Column projection, renaming and schema reconciliation between sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and order columns by name, dropping the others."""
    return df.select(*columns)


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to target names in one simultaneous select.

    Chained renames would collide ({x: y, y: z} must not give two `z`).
    Every mapped source column must exist; unmapped columns keep their name.
    """
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"columns missing from source: {missing}")
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def invert_mapping(mapping: Mapping[str, str]) -> dict[str, str]:
    """The inverse of a one-to-one rename mapping."""
    inverse = {dst: src for src, dst in mapping.items()}
    if len(inverse) != len(mapping):
        raise ValueError("mapping is not one-to-one")
    return inverse


def apply_schema_drift(
    df: DataFrame, mapping: Mapping[str, str], order: Sequence[str] | None = None
) -> DataFrame:
    """Rename canonical columns into a drifted layout and reorder them.

    `mapping` is the drifted-to-canonical mapping used when reading; this is
    its inverse, so reading the result back by name gives `df` again.
    """
    inverse = invert_mapping(mapping)
    renamed = rename_by_mapping(df.select(*inverse), inverse)
    return renamed.select(*(order or list(mapping)))


SCHEMA_DIFF_SCHEMA = StructType(
    [StructField("coluna", StringType(), False), StructField("lado", StringType(), False)]
)


def schema_diff(
    spark: SparkSession, left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Column names present on only one side, with the side's name.

    Reads only the two schemas; an empty result means the names match.
    """
    lcols, rcols = left.columns, right.columns
    rows = [(c, left_name) for c in lcols if c not in rcols]
    rows += [(c, right_name) for c in rcols if c not in lcols]
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def drift_audit(
    df: DataFrame,
    source_name: str,
    mapping: Mapping[str, str] | None,
    canonical: Sequence[str],
) -> DataFrame:
    """Compare by-name and by-position bindings of one export over the whole table.

    One row per canonical position: the canonical column, the source column
    the by-name read binds to it, the source column at that position, and the
    number of rows whose two bound values differ (NULL equals NULL, exact text).
    One scan computes all counts.
    """
    by_name = {dst: src for src, dst in (mapping or {}).items()}
    rows = []
    checks = []
    for i, canon in enumerate(canonical):
        named = by_name.get(canon, canon)
        if named not in df.columns:
            raise ValueError(f"{source_name}: no column binds to {canon!r}")
        positional = df.columns[i] if i < len(df.columns) else None
        rows.append((i + 1, canon, named, positional))
        if positional is None:
            differs = F.col(named).isNotNull()
        else:
            differs = ~F.col(named).eqNullSafe(F.col(positional))
        checks.append(F.count_if(differs).alias(f"d{i + 1}"))
    counts = df.agg(*checks)
    entries = [
        F.struct(
            F.lit(pos).cast("int").alias("posicao"),
            F.lit(canon).alias("coluna_canonica"),
            F.lit(named).alias("coluna_por_nome"),
            F.lit(positional).cast("string").alias("coluna_por_posicao"),
            F.col(f"d{pos}").cast("bigint").alias("linhas_divergentes"),
        )
        for pos, canon, named, positional in rows
    ]
    return counts.select(F.lit(source_name).alias("fonte"), F.inline(F.array(*entries)))
