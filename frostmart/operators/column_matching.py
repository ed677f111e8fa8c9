"""Guess which known column each column of a new export may hold, from its values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cells(df: DataFrame, new: bool) -> DataFrame:
    """One row per cell that has a value: the value and the column's number."""
    cells = F.array(*[F.struct(F.lit(i).alias("coluna"), F.col(f"`{c}`").cast("string").alias("valor")) for i, c in enumerate(df.columns)])
    return df.select(F.inline(cells)).where("valor is not null").select("valor", F.struct(F.lit(new).alias("nova"), "coluna").alias("coluna"))


def column_mapping_candidates(new: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a new and a known column with common values, best first for each new column.

    `semelhanca` is the number of distinct values in both columns over that in
    either. Names and order of the columns play no part, nor do repeated rows.

    An inverted index leads from each value to all columns that hold it, so one
    shuffle of distinct values scores all pairs of columns. What follows works
    on the few combinations of columns that share values.
    """
    index = _cells(new, True).unionByName(_cells(known, False)).groupBy("valor").agg(F.array_sort(F.collect_set("coluna")).alias("colunas"))
    shared = index.groupBy("colunas").agg(F.count("*").alias("valores"))
    side = lambda is_new: F.filter("colunas", lambda c: c["nova"] == is_new)["coluna"]
    combined = shared.select(side(True).alias("novas"), side(False).alias("conhecidas"), "valores")
    # A column paired with itself alone (-1 on the other side) counts its own distinct values.
    pairs = (
        combined.select(F.explode(F.array_append("novas", F.lit(-1))).alias("n"), "conhecidas", "valores")
        .select("n", F.explode(F.array_append("conhecidas", F.lit(-1))).alias("c"), "valores")
        .groupBy("n", "c").agg(F.sum("valores").alias("valores"))
    )
    common = F.col("valores") / (
        F.max(F.when(F.col("c") == -1, F.col("valores"))).over(Window.partitionBy("n"))
        + F.max(F.when(F.col("n") == -1, F.col("valores"))).over(Window.partitionBy("c"))
        - F.col("valores")
    )
    name = lambda df, at: F.element_at(F.array(*map(F.lit, df.columns)), F.col(at) + 1)
    scored = pairs.withColumn("semelhanca", common).where("n >= 0 and c >= 0").select(
        name(new, "n").alias("coluna_nova"), name(known, "c").alias("coluna_conhecida"),
        F.col("valores").alias("valores_comuns"), "semelhanca",
    )
    best = Window.partitionBy("coluna_nova").orderBy(F.desc("semelhanca"), "coluna_conhecida")
    return scored.withColumn("posicao", F.row_number().over(best))
