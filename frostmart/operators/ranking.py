"""Top-n, favourites, positions and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostmart.session import checkpointed


def with_position(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """Add a 1-based position by a total order.

    Uses one global window, so call it on aggregated rows (stores, bands,
    store-days), never on a fact table.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


_ROW_BITS = 33


def with_sorted_position(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """Add a 1-based position by a total order without a single-partition window.

    The rows are range-partitioned and sorted, each row gets its partition
    index and offset within the partition, and one small table of partition
    sizes (one row per partition) turns those into global positions. The
    sorted rows are checkpointed to the shared folder so that both passes
    see the same partitions.
    """
    sorted_rows = checkpointed(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned(F.col("_rid"), _ROW_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    within = F.col("_rid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return joined.withColumn(name, F.col("_offset") + within + 1).drop("_rid", "_part", "_offset")


def with_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add 1 + the number of rows with a greater `value`; NULL ranks after all others.

    Equal values share the least of their positions, so no task sees all rows.
    """
    placed = with_sorted_position(df, [F.col(value).desc_nulls_last()], name)
    return placed.withColumn(name, F.min(name).over(Window.partitionBy(value)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "posicao") -> DataFrame:
    """Global top k by `order`, with positions 1..k.

    Planned as a distributed take-ordered: each partition keeps its best k
    before one small merge.
    """
    best = df.orderBy(*order).limit(k)
    return with_position(best, order, name)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "posicao",
) -> DataFrame:
    """At most n rows per group by `order`; ties are not expanded."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def most_frequent_per_group(
    df: DataFrame, key: str, value: str, value_name: str | None = None, count_name: str = "n"
) -> DataFrame:
    """For each key, the value with the most rows; ties to the least value,
    a NULL value ranking after all others.

    Two aggregations: rows per (key, value), then the winner per key as the
    minimum of (-count, value is NULL, value). Both aggregate map-side, so a
    key holding a third of all rows is reduced before any shuffle.
    """
    value_name = value_name or value
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = pairs.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).isNull().alias("isnull"), F.col(value).alias("v"))).alias("_best")
    )
    return best.select(
        key,
        F.col("_best.v").alias(value_name),
        (-F.col("_best.neg")).cast("bigint").alias(count_name),
    )


def transpose_preview(df: DataFrame, n: int = 3, prefix: str = "linha_") -> DataFrame:
    """The first n rows in the order of all columns (ascending, NULLs last),
    shown with columns as rows: `coluna`, then one text column per row.

    Values are rendered as text: dates ISO, numbers plain, booleans
    true/false, NULL kept.
    """
    cols = df.columns
    order = [F.col(c).asc_nulls_last() for c in cols]
    best = df.orderBy(*order).limit(n)
    numbered = with_position(best, order, "_pos")
    long = numbered.select(
        "_pos",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor"))
                    for c in cols
                ]
            )
        ),
    )
    wide = long.groupBy("coluna").agg(
        *[
            F.max(F.when(F.col("_pos") == i, F.col("valor"))).alias(f"{prefix}{i}")
            for i in range(1, n + 1)
        ]
    )
    return wide
