"""Keep documents that read like trusted text and pass simple counts.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus, each distinct text once. A document's score is the mean log ratio of its
n-grams under the two; text unlike the trusted documents scores low. Every
document is held against one threshold, without chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from frostmart.llm.shared import sized, written
from frostmart.llm.words import (
    CODE_BITS, SPACED, WHITE_SPACE, Words, bounded_slices, byte_kinds, find_words, keyed, lower_ascii, mix, per_text, text_bytes, windows,
)

#: Buckets that n-grams are hashed to.
BUCKETS = 10_000
#: Least mean log ratio of a document that is kept.
THRESHOLD = -0.25
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

_TOKENS = byte_kinds(separator=WHITE_SPACE, word=(), marks=punctuation.replace("_", "").encode())
_LINES = byte_kinds(separator=b"\n")
_SYMBOLS = byte_kinds(symbol=b"#*$%&|<>")


def _ngram_buckets(data: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and token pair, and where each text's begin: runs of
    letters and digits are tokens, and so are runs of punctuation."""
    tokens = find_words(lower_ascii(data), text_start, _TOKENS)
    pair = mix(tokens.code[:-1] * np.uint64(3) + tokens.code[1:]) if len(tokens.code) else tokens.code
    last = np.zeros(len(tokens.code) + 1, bool)
    last[tokens.first] = True
    bucket = np.full((len(tokens.code), 2), BUCKETS, np.int64)
    bucket[:, 0] = tokens.code % np.uint64(BUCKETS)
    inside = np.flatnonzero(~last[1:-1])
    bucket[inside, 1] = pair[inside] % np.uint64(BUCKETS)
    return bucket.ravel(), tokens.first * 2


def fit_log_ratio(docs: DataFrame) -> np.ndarray:
    """Log ratio of every bucket under trusted documents and under all.

    `docs` has a text, a boolean `trusted` and, if known, a `lang`. A bucket's
    n-grams in trusted documents are compared with those expected if trusted
    documents were like all others of their languages, both with one more than
    counted. Where there is no evidence the ratio is thus 0: for every bucket without trusted
    documents, and for the words of a language that has none.

    Every distinct text of a language counts once, however many copies it has, and is trusted if
    one of them is: else the words of a text with many copies would look
    untypical of trusted documents. What comes back is one row per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in bounded_slices(batches):
            bucket, first = _ngram_buckets(*text_bytes(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
            weights = [np.repeat(batch.column(share).to_numpy(), np.diff(first)) for share in ("everywhere", "trusted")]
            for number, name in enumerate(langs.dictionary.to_pylist()):
                own = lang == number
                total = totals.setdefault(name, np.zeros((2, BUCKETS + 1)))
                for counted, weight in zip(total, weights):
                    counted += np.bincount(bucket[own], weight[own], minlength=BUCKETS + 1)
        for name, total in totals.items():
            used = np.flatnonzero(total[0, :BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), *map(pa.array, (used, *total[:, used]))],
                names=["lang", "bucket", "everywhere", "trusted"],
            )

    # The shares of a text's copies add up to one text, so rounded sums are exact counts.
    whole = lambda name: F.round(F.sum(name)).alias(name)
    counts = (
        _shares_of_copies(docs)
        .mapInArrow(count, "lang string, bucket long, everywhere double, trusted double")
        .groupBy("lang", "bucket").agg(whole("everywhere"), whole("trusted"))
        .toArrow().to_pandas()
    )
    expected, trusted = np.ones((2, BUCKETS))
    for _, found in counts.groupby("lang"):
        expected[found["bucket"]] += found["everywhere"] * (found["trusted"].sum() / found["everywhere"].sum())
        trusted[found["bucket"]] += found["trusted"]
    return np.log(trusted / expected)


def _shares_of_copies(docs: DataFrame) -> DataFrame:
    """(text, lang, everywhere, trusted): the part that each row has in its text's copies, and in the trusted ones.

    Only hashes are grouped; the texts stay where they are unless very many have copies.
    """
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select("text", lang.alias("lang"), F.coalesce("trusted", F.lit(False)).alias("good"))
    rows = rows.withColumn("code", F.xxhash64("text", "lang"))
    copies = rows.groupBy("code").agg(F.count("*").alias("copies"), F.count_if("good").alias("good_copies"))
    repeated = written(copies.where("copies > 1"), "repeated-texts")
    part = lambda copies: 1 / F.coalesce(copies, F.lit(1))
    return rows.join(sized(repeated), "code", "left").select(
        "text",
        "lang",
        part("copies").alias("everywhere"),
        F.when(F.col("good"), part("good_copies")).otherwise(0.0).alias("trusted"),
    )


def _repeated(code: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the hashes occur twice or more in their text."""
    key = keyed(code, owner)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found = np.zeros(len(key), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def _repeat_words(words: Words) -> np.ndarray:
    """Words per text that lie in a window found twice or more in it."""
    code, owner, at = windows(words, REPEAT_WORDS)
    starts = at[_repeated(code, owner)]
    depth = np.zeros(len(words.code) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + REPEAT_WORDS, -1)
    return per_text(np.cumsum(depth)[:-1] > 0, words.first)


def _repeat_lines(data: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line."""
    lines = find_words(data, text_start, _LINES)
    marks = np.concatenate([[0], np.cumsum(SPACED[data])])
    worded = marks[lines.end] > marks[lines.start]
    code, owner = lines.code[worded] >> np.uint64(64 - CODE_BITS), lines.text_of_word()[worded]
    distinct = np.unique(keyed(code, owner)) >> np.uint64(CODE_BITS)
    texts = len(text_start) - 1
    return np.bincount(owner, minlength=texts) - np.bincount(distinct.astype(np.int64), minlength=texts)


def _judge(batch: pa.RecordBatch, weights: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Counts, score and verdict of every text of a batch, as columns."""
    data, text_start = text_bytes(batch.column("text"))
    words = find_words(data, text_start)
    n_words, repeat = words.count(), _repeat_words(words)
    chars = ((data & 0xC0) != 0x80) & (SPACED[data] != 0)
    bucket, first = _ngram_buckets(data, text_start)
    total = np.concatenate([[0.0], np.cumsum(weights[bucket])])[first]
    score = np.diff(total) / np.maximum(per_text(bucket < BUCKETS, first), 1)
    failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(chars, text_start),
        "n_symbols": per_text(_SYMBOLS[data] == 0, text_start),
        "n_dup_lines": _repeat_lines(data, text_start),
        "n_repeat_words": repeat,
        "base_failed": failed,
        "kept": ~failed & (score >= threshold),
        "score": score,
    }


def apply_quality_rules(docs: DataFrame, log_ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict of every row of `docs` (doc_id, text).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score. `base_failed` holds for fewer than
    20 words, and where over 30 % of the words lie in runs of eight that the
    text repeats; others are kept if their score reaches `threshold`. A null
    text has no words.
    """
    weights = np.append(log_ratio, 0.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            columns = _judge(batch, weights, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns.values())], names=["doc_id", *columns]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double",
    )


def keep_quality(docs: DataFrame, log_ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, all columns, that `apply_quality_rules` keeps."""
    weights = np.append(log_ratio, 0.0)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            yield batch.filter(pa.array(_judge(batch, weights, threshold)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
