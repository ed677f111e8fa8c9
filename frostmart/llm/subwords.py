"""Features of distinct words, and labelled samples, for models trained on the driver."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from frostmart.llm.words import Words, mix, ranges


def subword_features(words: Words, at: np.ndarray, sizes: Sequence[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) pairs: the hashed features of the words with index `at`.

    Each word has itself, its beginnings and ends of each size in bytes, and
    all n-grams of these sizes.
    """
    start, length = words.start[at], words.end[at] - words.start[at]
    number = np.arange(len(at))
    owners, codes = [number], [words.code[at]]
    for kind, size in enumerate(sizes, 1):
        runs = np.maximum(length - size + 1, 0)
        place = ranges(start, runs)
        code = np.full(len(place), kind, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | words.data[place + i]
        owners.append(np.repeat(number, runs))
        codes.append(mix(code))
        ends = np.cumsum(runs)[runs > 0]
        for side, edge in enumerate((ends - runs[runs > 0], ends - 1), 1):
            owners.append(number[runs > 0])
            codes.append(mix(code[edge] + (np.uint64(side) << np.uint64(56))))
    return np.concatenate(owners), (np.concatenate(codes) % np.uint64(buckets)).astype(np.int64)


def summed(owner: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Row sums of a (len(owner), d) array by owner."""
    return np.stack([np.bincount(owner, values[:, d], minlength=rows) for d in range(values.shape[1])], axis=1)


def _shares(rows: np.ndarray, chars: np.ndarray, max_rows: int, max_chars: int) -> np.ndarray:
    """Part of each label's texts to draw: one common part, but more of rare labels.

    A quarter of the rows and characters is first offered to all labels alike.
    """
    part = lambda limit, sizes: limit / (4 * len(sizes)) / np.maximum(sizes, 1)
    least = np.minimum(1, np.minimum(part(max_rows, rows), part(max_chars, chars)))
    fits = lambda share: share @ rows <= max_rows and share @ chars <= max_chars
    if fits(np.ones(len(rows))):
        return np.ones(len(rows))
    low, high = 0.0, 1.0
    for _ in range(60):
        common = (low + high) / 2
        low, high = (common, high) if fits(np.maximum(least, common)) else (low, common)
    return np.maximum(least, low)


def labelled_sample(labelled: DataFrame, max_rows: int, max_chars: int) -> pa.Table:
    """About `max_rows` rows and `max_chars` characters of (text, label) at most, as a local table.

    Copies of a text with the same label count as one row. Labels keep their
    shares, except that rare ones get more, so that they can be learned from a large table too.
    Rows are chosen by a hash of their text, so the same table gives the same
    sample, and come in order of it. Null texts and labels are left out.
    """
    rows = labelled.select("text", "label").dropna().withColumn("draw", F.xxhash64("text", F.lit("sample")))
    distinct = rows.groupBy("label", "draw").agg(F.max(F.char_length("text")).alias("chars"))
    sizes = distinct.groupBy("label").agg(F.count("*"), F.sum("chars")).collect()
    labels, count, chars = zip(*sizes) if sizes else ((), (), ())
    shares = _shares(np.array(count, float), np.array(chars, float), max_rows, max_chars) if sizes else ()
    # The whole range of the hash, so that a tiny share of a very large table still draws rows.
    bounds = [(label, int(share * 2**64) - 2**63 - 1) for label, share in zip(labels, map(float, shares))]
    bounded = labelled.sparkSession.createDataFrame(bounds, StructType([rows.schema["label"]]).add("bound", "long"))
    sample = rows.join(F.broadcast(bounded), "label").where("draw <= bound").select("text", "label", "draw").distinct().toArrow()
    if sizes and not sample.num_rows:
        raise ValueError(f"no row drawn from {sum(count)} labelled texts; allow more rows or characters")
    return sample.sort_by([("draw", "ascending"), ("label", "ascending"), ("text", "ascending")]).combine_chunks()
