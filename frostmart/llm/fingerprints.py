"""Small fingerprints of documents that estimate how alike they are.

A fingerprint is a bottom-k sketch: the k smallest distinct hashes of a
text's word shingles, as an array. Fingerprints of parts merge into that of
the whole, and two of them estimate resemblance (Jaccard similarity),
containment and the number of distinct shingles. Everything here is a column
expression or a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from frostmart.llm.shared import lower_ascii

SIZE = 128
SHINGLE_WORDS = 5


def _reading_order() -> WindowSpec:
    """Documents of a range of ids, one after the other: both uses share one shuffle and sort."""
    return Window.partitionBy("part").orderBy("after", "place", "text")


def with_sketch(df: DataFrame, text: str, name: str, k: int = SIZE) -> DataFrame:
    """`df` with the fingerprint of column `text` as column `name`.

    Words lie between ASCII white space, A-Z as a-z. A text of one to four
    words has its whole sequence as its only shingle. Null and texts without
    words have an empty fingerprint.
    """
    # The words are named twice below, so they are split once per row and not once per shingle.
    split = df.withColumn(
        "sketch_words", F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(r"([^\x20\x09-\x0D]+)"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("sketch_words") - SHINGLE_WORDS + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("sketch_words", i, SHINGLE_WORDS)))
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    empty = F.array().cast("array<bigint>")
    return split.withColumn(name, F.when(F.size("sketch_words") > 0, sketch).otherwise(empty)).drop("sketch_words")


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two texts, exact if both fit in k hashes.

    The k smallest hashes of both together are a random sample of all shingles;
    the share of them found in both is the estimate. Two empty texts are alike.
    """
    sample = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(sample, F.array_intersect(a, b)))
    return F.when(F.size(sample) > 0, common / F.size(sample)).otherwise(F.lit(1.0))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below k: k hashes fill the
    part of the hash range up to the largest of them."""
    reach = (F.element_at(a, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of `a` that `b` has too."""
    alike, size_a, size_b = resemblance(a, b, k), distinct_shingles(a, k), distinct_shingles(b, k)
    return F.when(size_a > 0, F.least(F.lit(1.0), alike * (size_a + size_b) / ((1 + alike) * size_a))).otherwise(
        F.lit(1.0)
    )


def merge_sketches(df: DataFrame, group: str, sketch: str, k: int = SIZE) -> DataFrame:
    """(group, sketch): the fingerprint of all texts of a group together.

    Hashes are made distinct map-side, and the rank limit drops all but k per
    group before the last shuffle, so a group may hold most of the rows.
    """
    hashes = df.select(group, F.explode(sketch).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(group).orderBy("hash"))
    return (
        hashes.withColumn("place", place).where(F.col("place") <= k)
        .groupBy(group).agg(F.sort_array(F.collect_list("hash")).alias(sketch))
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` with the `next_text`, that of the next doc_id.

    The last document is followed by the first. Repeated ids follow each other
    in order of their text; a null id comes before all others.

    Texts are dealt once, to ranges of ids that hold about equally many. The
    first document of a range is copied to the end of the range before it;
    `copied` marks these rows, which only serve their neighbour.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(place.alias("place")).agg(
        F.min("place"), F.percentile_approx("place", [i / count for i in range(1, count)])
    ).first()
    smallest = found[0] if found[0] is not None else 0
    bounds = sorted({*(found[1] or [])} - {smallest})
    part = _ranges_below(bounds, F.col("place"))
    bound = F.get(F.array(*map(F.lit, bounds)).cast("array<bigint>"), F.col("part") - 1)
    none = F.lit(None).cast("int")
    dealt = docs.select("doc_id", "text", place.alias("place")).withColumn("part", part).select(
        "doc_id", "text", "place",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("part").alias("part"), F.lit(0).alias("after")),
                    F.struct(F.when(F.col("place") == bound, F.col("part") - 1).alias("part"), F.lit(1).alias("after")),
                    F.struct(
                        F.when(F.col("place") == smallest, F.lit(len(bounds))).otherwise(none).alias("part"),
                        F.lit(2).alias("after"),
                    ),
                ),
                lambda x: x["part"].isNotNull(),
            )
        ).alias("to"),
    )
    dealt = dealt.select("doc_id", "text", "place", "to.part", "to.after")
    return dealt.select(
        "*", F.lead("text").over(_reading_order()).alias("next_text"), (F.col("after") > 0).alias("copied")
    )


def _ranges_below(bounds: list[int], value: Column) -> Column:
    """How many of the sorted `bounds` are at most `value`, found in two steps."""
    step = int(len(bounds) ** 0.5) + 1
    coarse = F.array(*map(F.lit, bounds[step - 1 :: step])).cast("array<bigint>")
    fine = F.array(*[F.array(*map(F.lit, bounds[i : i + step])).cast("array<bigint>") for i in range(0, len(bounds) + 1, step)])
    block = F.size(F.filter(coarse, lambda b: b <= value))
    return block * step + F.size(F.filter(F.coalesce(F.get(fine, block), F.array().cast("array<bigint>")), lambda b: b <= value))


def edited_likeness(docs: DataFrame, k: int = SIZE) -> DataFrame:
    """Every document's fingerprint against an edited copy and against its neighbour.

    Columns: doc_id, text, edited (the second half of the text replaced by as
    many characters from the start of the next document, or all it has),
    sketch, edited_sketch, next_sketch. A null text is empty.
    """
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    filled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next_text(filled).withColumn(
        "edited",
        F.when(~F.col("copied"), F.concat(F.left("text", (chars - half).cast("int")), F.left("next_text", half))),
    )
    sketched = with_sketch(paired, "text", "sketch", k).withColumn("next_sketch", F.lead("sketch").over(_reading_order()))
    return with_sketch(sketched.where(~F.col("copied")), "edited", "edited_sketch", k).select(
        "doc_id", "text", "edited", "sketch", "edited_sketch", "next_sketch"
    )
