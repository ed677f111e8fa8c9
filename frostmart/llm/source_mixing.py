"""Mix documents of several sources so that each source has its target share of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from frostmart.llm.shared import renamed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Parts into which documents of like size are dealt, so that no task counts a whole source.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """(source, source_size, target) from one row per source: source, source_size.

    Sources in order of code points, null last, take the weights in turn and
    divide `share` times all words by them. No target exceeds `most` times its
    source's size; what is over goes to the other sources by weight. Filling
    sources in order of size per weight finds the common level in one pass.
    The windows see one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * share - filled) / open_weight
    return weighted.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.max("level").over(everyone) * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 1,
) -> DataFrame:
    """`docs` with a struct `mix`: size, source_size, target and copies of every document.

    Systematic sampling: each document of a source expects target / source_size
    copies. These are summed up along the source, one random offset is added,
    and a document gets a copy for every whole number that its part crosses.
    Documents run from large to small, so copies spread evenly over all sizes
    and the words taken come near the target. The same rows and
    `seed` give the same copies. Documents without words add none to the mix,
    nor do sources without any. Repeated rows count as documents of their own.

    A document's place in its source is its place in a part of the source plus
    the documents of earlier parts, so no source is ordered by one task.
    """
    plain, names = renamed(docs)
    source = F.coalesce(F.concat(F.lit("="), names["source"]), F.lit(""))
    size = word_count(F.col(names["text"]))
    row = F.xxhash64(*[names[c] for c in ("doc_id", "text") if c in names])
    dealt = plain.withColumns({"mix_size": size, "mix_source": source, "mix_row": row}).withColumns(
        {
            "mix_band": -F.floor(F.log2(F.col("mix_size") + 1) * 8).cast("int"),
            "mix_part": F.pmod("mix_row", F.lit(PARTS)).cast("int"),
        }
    )
    part = ["mix_source", "mix_band", "mix_part"]
    parts = dealt.groupBy(*part).agg(
        F.first(names["source"]).alias("source"), F.count("*").alias("documents"), F.sum("mix_size").alias("words")
    )
    sources = source_targets(
        parts.groupBy("mix_source").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")),
        weights, share, most,
    ).withColumn("mix_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    before = F.sum("documents").over(
        Window.partitionBy("mix_source").orderBy("mix_band", "mix_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        parts.select(*part, F.coalesce(before, F.lit(0)).alias("mix_before"))
        .join(sources, "mix_source")
        .select(*part, "mix_before", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    )
    place = F.row_number().over(Window.partitionBy(*part).orderBy(F.desc("mix_size"), "mix_row")) + F.col("mix_before")
    rate = F.coalesce(F.try_divide("mix_target", "mix_source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("mix_source", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    crossed = F.floor(F.col("mix_place") * rate + offset) - F.floor((F.col("mix_place") - 1) * rate + offset)
    return dealt.join(placed, part).withColumn("mix_place", place).select(
        *[F.col(at).alias(c) for c, at in names.items()],
        F.struct(
            F.col("mix_size").alias("size"),
            F.col("mix_source_size").alias("source_size"),
            F.col("mix_target").alias("target"),
            crossed.cast("long").alias("copies"),
        ).alias("mix"),
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document of `mix_sources` as often as it has copies."""
    return mixed.where("mix.copies > 0").withColumn(
        "mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    ).drop("mix")
