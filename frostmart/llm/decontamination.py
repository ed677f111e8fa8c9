"""Find passages of benchmark items in a corpus, so that no model is tested on what it has read.

A document is contaminated where it holds ten consecutive words of an item, or
all words of a shorter item. Each such window of an item is looked for as a
set join with prefix filtering:

1. Windows are split into shingles of three words, and all documents are
   counted to order each window's shingles by rarity.
2. A document that holds a whole window holds its rarest shingle too. That one
   shingle is the necessary prefix, so documents and windows are joined on it alone.
3. The place of the shingle in the document and in the window says where the
   window would begin. It must fit between the document's ends.
4. What is left is verified word by word.

Documents send nothing but the surroundings of such shingles to the join, so
texts are never shuffled and a clean document costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from frostmart.llm.shared import sized, written
from frostmart.llm.words import (
    CODE_BITS, Words, bounded_slices, byte_kinds, find_words, lower_ascii, ranges, text_bytes, windows,
)

#: Consecutive words that make a passage.
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the filter that tells which shingles of a document may matter; 8 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 26
#: Bits in one row of Spark's bitmaps.
_BITMAP_BITS = 32768

# Runs of letters and digits; every character outside ASCII counts as a letter.
_WORDS = byte_kinds(separator=[b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())])


def _words(batch: pa.RecordBatch) -> Words:
    data, text_start = text_bytes(batch.column("text"))
    return find_words(lower_ascii(data), text_start, _WORDS)


def _lists(values: np.ndarray, length: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(values))


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, codes, shingles): the windows of every item, as hashes of their words and shingles.

    An item with fewer than `size` words is one window, one without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _words(batch)
            count = words.count()
            length = np.minimum(count, size)
            n_windows = np.where(count > 0, count - length + 1, 0)
            item = np.repeat(np.arange(len(count)), n_windows)
            start, length = ranges(words.first[:-1], n_windows), length[item]
            # Shingles of the item's windows; items shorter than a shingle have one of their own length.
            width = np.minimum(length, SHINGLE_WORDS)
            n_shingles = length - width + 1
            place = ranges(start, n_shingles)
            shingle = np.zeros(len(place), np.int64)
            for words_each in range(1, SHINGLE_WORDS + 1):
                own = np.repeat(width == words_each, n_shingles)
                shingle[own] = _shingles_at(words, words_each)[place[own]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id").take(pa.array(item)),
                    _lists(words.code[ranges(start, length)].view(np.int64), length),
                    _lists(shingle, n_shingles),
                ],
                names=["item_id", "codes", "shingles"],
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, codes array<long>, shingles array<long>"
    )


def _shingles_at(words: Words, size: int) -> np.ndarray:
    """Hash of the `size` words from every word on, -1 where the text ends before.

    The bits above the hash say how many words a shingle has, so that those of different sizes never match.
    """
    code, _, at = windows(words, size)
    found = np.full(len(words.code), -1, np.int64)
    found[at] = code.view(np.int64) | (size << CODE_BITS)
    return found


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """Bitmap of the hashes in column `shingle`. It may let others through, but none of these is missed."""
    bit = F.pmod("shingle", F.lit(FILTER_BITS)) + 1
    parts = (
        shingles.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    )
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, row in zip(parts["part"].to_pylist(), parts["bits"]):
        bits[part - 1] = np.frombuffer(row.as_py(), np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    place = shingle & (FILTER_BITS - 1)
    return ((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1) & (shingle >= 0)


def _counted(docs: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """(shingle, found): how often the documents hold the shingles, and perhaps some others."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(shingles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _words(batch)
            at = [_shingles_at(words, width) for width in widths]
            found = np.concatenate([s[_passes(shared.value, s)] for s in at])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(found, return_counts=True))), names=["shingle", "found"])

    return docs.select("text").mapInArrow(run, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))


def _surroundings(docs: DataFrame, prefixes: DataFrame, widths: list[int], size: int) -> DataFrame:
    """(doc_id, row_code, n_words, hits): per document its places with a shingle of `prefixes`.

    A hit has the shingle, its word's number, and the words around it as far as
    a window reaches, of which `before` stand before it. Shingles shorter than
    three words are whole items and need no surroundings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(prefixes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = _words(batch)
            found = []
            for width in widths:
                shingle = _shingles_at(words, width)
                at = np.flatnonzero(_passes(shared.value, shingle))
                found.append((at, shingle[at], np.full(len(at), width)))
            at, shingle, width = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(at, kind="stable")
            at, shingle, width = at[order], shingle[order], width[order]
            text = np.searchsorted(words.first, at, "right") - 1
            reach = np.where(width == SHINGLE_WORDS, size - width, 0)
            start = np.maximum(at - reach, words.first[text])
            end = np.minimum(at + width + reach, words.first[text + 1])
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(shingle),
                    pa.array(at - words.first[text]),
                    pa.array(at - start),
                    _lists(words.code[ranges(start, end - start)].view(np.int64), end - start),
                ],
                names=["shingle", "word", "before", "around"],
            )
            count = np.bincount(text, minlength=batch.num_rows)
            bounds = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_code"), pa.array(words.count()),
                 pa.ListArray.from_arrays(pa.array(bounds), hits)],
                names=["doc_id", "row_code", "n_words", "hits"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("row_code")).mapInArrow(
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_code long, n_words long, "
        "hits array<struct<shingle: long, word: long, before: long, around: array<long>>>",
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_hit, items, passages.

    `n_hit` counts words inside any occurrence of a window of `benchmark`
    (item_id, text), `items` lists the distinct item_ids, as sorted strings, that these
    come from, and `passages` the stretches hit, as structs of `first_word` and
    `end_word` (not included), words counted from 0.
    Other columns are not read. Null texts have no words and thus no windows;
    items with a null id are found, but not listed. Rows that repeat both
    doc_id and text get the same result each. Without a benchmark nothing is hit.
    """
    if size < SHINGLE_WORDS:
        raise ValueError(f"a window needs {SHINGLE_WORDS} words at least, not {size}")
    wanted = written(item_windows(benchmark, size), "item-windows")
    widths = sorted(r[0] for r in wanted.select(F.least(F.size("codes"), F.lit(SHINGLE_WORDS))).distinct().collect())
    if not widths:
        nothing = F.array().cast("array<string>"), F.array().cast("array<struct<first_word: long, end_word: long>>")
        counted = _surroundings(docs, wanted.selectExpr("0L shingle").limit(0), [SHINGLE_WORDS], size)
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), nothing[0].alias("items"), nothing[1].alias("passages"))
    shingles = wanted.select(F.explode("shingles").alias("shingle")).distinct()
    counts = written(_counted(docs, shingles, widths).join(shingles, "shingle", "left_semi"), "shingle-counts")
    rarest = F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "shingle", "place"))
    prefixes = written(
        wanted.select("codes", "shingles").distinct()
        .select("codes", F.posexplode("shingles").alias("place", "shingle"))
        .join(counts, "shingle", "left").groupBy("codes").agg(rarest.alias("rarest"))
        .where("rarest.found > 0").select("codes", F.xxhash64("codes").alias("window"), "rarest.shingle", "rarest.place"),
        "window-prefixes",
    )
    near = written(_surroundings(docs, prefixes, widths, size), "document-shingles")
    key = ["doc_id", "row_code"]
    first = F.col("before") - F.col("place")
    found = written(
        near.select(*key, F.inline("hits"))
        .join(sized(prefixes), "shingle")
        .where((first >= 0) & (first + F.size("codes") <= F.size("around")))
        .where(F.slice("around", F.greatest(first, F.lit(0)).cast("int") + 1, F.size("codes")) == F.col("codes"))
        .select(*key, (F.col("word") - F.col("place")).alias("first_word"), F.size("codes").alias("words"), "window"),
        "windows-found",
    )
    holders = written(
        wanted.where("item_id is not null")
        .select(F.xxhash64("codes").alias("window"), F.col("item_id").cast("string").alias("item")).distinct(),
        "window-items",
    )
    items = found.select(*key, "window").distinct().join(sized(holders), "window").groupBy(*key).agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    joined = near.select(*key, "n_words")
    for part in (_passages(found, key), items):
        part = part.withColumnsRenamed({"doc_id": "of_doc", "row_code": "of_row"})
        same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("row_code") == F.col("of_row"))
        joined = joined.join(part, same, "left").drop("of_doc", "of_row")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("passages", F.array().cast("array<struct<first_word: long, end_word: long>>")).alias("passages"),
    )


def _passages(found: DataFrame, key: list[str]) -> DataFrame:
    """Per document its windows joined where they overlap or touch, and the words they cover."""
    spans = found.groupBy(*key, "first_word").agg(F.max(F.col("first_word") + F.col("words")).alias("end_word"))
    ordered = Window.partitionBy(*key).orderBy("first_word")
    earlier = F.max("end_word").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", (F.coalesce(earlier, F.lit(-1)) < F.col("first_word")).cast("int"))
    stretches = (
        begins.withColumn("stretch", F.sum("begins").over(ordered))
        .groupBy(*key, "stretch").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
    )
    return stretches.groupBy(*key).agg(
        F.sum(F.col("end_word") - F.col("first_word")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("first_word", "end_word"))).alias("passages"),
    )
