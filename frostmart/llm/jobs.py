"""Each operator of this package applied to a whole table of a folder.

Every function takes (spark, folder) and returns a DataFrame; `folder` holds
one Parquet dataset per table. Texts and ids that would be as large as the
input are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostmart.llm import (
    bpe_encoding, decontamination, fill_in_middle, fingerprints, jaccard_join, language_crf, licence_scan, line_dedup,
    quality_classifier, quality_rules, source_mixing, warc_archive,
)
from frostmart.llm.shared import sized
from frostmart.session import new_run_folder

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed part of the documents by id, to hold some out from training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _text_sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def licence_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` concern phrases that
    name a licence; `labels` adds the licences whose wording the text has.
    `score` is 1 with such a phrase, else the largest part of a template found.
    """
    names = lambda found: F.array_sort(F.array_distinct(found["label"]))
    phrases, spans = F.col("phrases"), F.col("spans")
    return licence_scan.scan_licences(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        F.array_join(names(phrases), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases["label"], spans["label"])), ",").alias("labels"),
        F.when(F.size(phrases) > 0, F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max(spans["covered"]), F.lit(0.0))))
        .alias("score"),
        spans.alias("licence_spans"),
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    known = docs.where(~held_out & F.col("lang").isNotNull()).select("text", F.col("lang").alias("label"))
    model = language_crf.fit_language_model(known)
    return language_crf.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likeness to trusted documents and verdict of every document."""
    docs = _table(spark, folder, "documents")
    return quality_rules.apply_quality_rules(docs, trusted_log_ratio(docs, _table(spark, folder, "labels")))


def trusted_log_ratio(docs: DataFrame, labels: DataFrame):
    """N-gram ratios with the documents of `labels` that have quality 1 as the trusted ones.

    Without any, all ratios are 0, and only the simple counts reject documents.
    """
    trusted = labels.where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    return quality_rules.fit_log_ratio(docs.select("doc_id", "text", "lang").join(sized(trusted), "doc_id", "left"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    text = lambda sketch: F.concat_ws(" ", F.transform(sketch, F.hex))
    a, b, after = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return fingerprints.edited_likeness(_table(spark, folder, "documents")).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        _text_sha256(F.col("edited")).alias("edited_sha256"),
        text(a).alias("fingerprint"),
        text(b).alias("edited_fingerprint"),
        fingerprints.resemblance(a, b).alias("near_edited"),
        fingerprints.resemblance(a, after).alias("near_next"),
        fingerprints.distinct_shingles(a).alias("n_shingles"),
        fingerprints.containment(a, b).alias("contained_in_edited"),
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, n_shingles, component_id."""
    return jaccard_join.near_duplicate_classes(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    labelled = docs.select("doc_id", "text").join(sized(known.distinct()), "doc_id").select("text", "label")
    model = quality_classifier.fit_quality_model(labelled)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, of every document."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("line_counts.lines").alias("n_lines"),
        F.col("line_counts.dropped").alias("n_dropped"),
        _text_sha256(F.col("text")).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with target source weights takes from every document."""
    mixed = source_mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies",
    )


def token_ids(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of every document, with digests of them and of the text that they decode to."""
    file = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    decoded = bpe_encoding.encode_and_decode(docs, file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _text_sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _text_sha256(F.col("text")).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """`token_ids` of the documents table."""
    return token_ids(_table(spark, folder, "documents")).drop("ids")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives without repeated payloads, and report what the archives hold."""
    path = new_run_folder(spark, "archives")
    warc_archive.write_archives(_table(spark, folder, "pages"), path)
    records = warc_archive.resolve_revisits(warc_archive.read_archives(spark, path, payloads=False))
    page = lambda record: F.nullif(F.split_part(record, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.col("computed_digest").alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _text_sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the new text and of the old one rebuilt from it."""
    return fill_in_middle.fill_in_middle(_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _text_sha256(F.col("text")).alias("output_sha256"),
        _text_sha256(fill_in_middle.restored_text(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
