"""Deduplication and stacking of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostmart.functions.text import column_named
from frostmart.session import checkpointed

#: Most repeated row hashes that are sent to every task, about 100 MB.
MOST_REPEATED = 4_000_000


def dedup_exact(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULLs compare equal.

    Rows are dealt out by their whole content first. A task then holds the
    distinct rows of one shuffle partition, whose size Spark bounds, and never
    those of a whole input split. All copies of a row meet in one task, which
    keeps a single one of them in memory. Rows are compared as one value,
    which is faster than with a key for each column of a wide table.
    """
    rows = df.select(F.struct(*map(column_named, df.columns)).alias("linha"))
    return rows.repartition("linha").distinct().select("linha.*")


def dedup_rare_repeats(df: DataFrame, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """The rows of `dedup_exact`, with little to shuffle where few rows have copies.

    Finds the hashes that several rows share, which runs at once. Only rows
    with such a hash are then compared whole, so different rows with equal
    hashes all stay. With more than `most_repeated` of these hashes, all rows
    are compared. Reads `df` three times, so it should come from files.
    """
    # Forty bits tell most rows apart and leave less to shuffle than all 64.
    row_hash = F.shiftrightunsigned(F.xxhash64(*map(column_named, df.columns)), 24)
    hashes = df.select(row_hash.alias("_hash")).repartition("_hash")
    repeated = checkpointed(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"))
    if repeated.count() > most_repeated:
        return dedup_exact(df)
    has_copy = row_hash == repeated["_hash"]
    alone, copied = (df.join(F.broadcast(repeated), has_copy, how) for how in ("left_anti", "left_semi"))
    return alone.unionByName(dedup_exact(copied))


def concat_by_name(dfs: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Append frames by column name, keeping duplicates.

    A column absent from one input is NULL there.
    """
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=allow_missing)
    return out


def union_sources(dfs: Sequence[DataFrame], dedup: str = "per_source") -> DataFrame:
    """Combine sources by name with exact-repeat removal.

    'per_source' removes repeats within each source and keeps a row that is
    in two sources twice; 'global' removes repeats of the appended whole;
    'none' keeps everything.
    """
    if dedup == "per_source":
        return concat_by_name([dedup_exact(df) for df in dfs], allow_missing=False)
    if dedup == "global":
        return dedup_exact(concat_by_name(dfs, allow_missing=False))
    if dedup == "none":
        return concat_by_name(dfs, allow_missing=False)
    raise ValueError(f"dedup must be 'per_source', 'global' or 'none', not {dedup!r}")


def tag_source(df: DataFrame, name: str, column: str = "fonte") -> DataFrame:
    return df.withColumn(column, F.lit(name))
