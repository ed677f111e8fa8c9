"""Prepare a document corpus for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `docs` is what
the stage before has kept, and `folder` holds the other tables. `run` writes
every stage's result to the cluster's shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from frostmart.llm import jaccard_join, jobs, line_dedup, quality_rules, source_mixing
from frostmart.llm.shared import written


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those that `labels` marks good are the trusted ones."""
    ratio = jobs.trusted_log_ratio(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.keep_quality(docs, ratio)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that one before it has."""
    kept = line_dedup.drop_repeated_lines(docs).drop("line_counts")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return source_mixing.emit_copies(source_mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text they decode to."""
    return jobs.token_ids(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
