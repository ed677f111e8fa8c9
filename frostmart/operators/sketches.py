"""Mergeable heavy-hitter summaries (weighted Misra-Gries).

Each partition keeps at most k weighted counters; when a new batch pushes it
over k, every counter is lowered by the (k+1)-th largest weight and the
non-positive ones are dropped. Per-partition summaries are merged by adding
counters. An estimate never exceeds the true weight and falls short of it by
at most total_weight / (k + 1), whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from frostmart.session import checkpointed


def partition_summaries(df: DataFrame, keys: Sequence[str], weight: str, k: int) -> DataFrame:
    """One Misra-Gries summary of at most k counters per input partition,
    plus one row per partition (`_total` true) holding its total weight."""
    keys = list(keys)
    key_fields = [df.schema[c] for c in keys]
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in key_fields]
        + [StructField("_w", DoubleType()), StructField("_total", BooleanType())]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained so that executors need only pandas to run it.
        def reduce(summary: pd.Series) -> pd.Series:
            if len(summary) <= k:
                return summary
            cut = summary.nlargest(k + 1).iloc[-1]
            lowered = summary - cut
            return lowered[lowered > 0]

        null_mark = "\u0000"
        summary = None
        total = 0.0
        for batch in batches:
            batch = batch[batch[weight].notna()]
            if batch.empty:
                continue
            total += float(batch[weight].sum())
            batch = batch.astype({c: "object" for c in keys}).fillna({c: null_mark for c in keys})
            local = batch.groupby(keys)[weight].sum().astype("float64")
            summary = local if summary is None else summary.add(local, fill_value=0.0)
            summary = reduce(summary)
        # One extra row per partition carries the partition's total weight.
        yield pd.DataFrame([[None] * len(keys) + [total, True]], columns=keys + ["_w", "_total"])
        if summary is None or summary.empty:
            return
        out = summary.reset_index()
        out.columns = keys + ["_w"]
        for c in keys:
            out[c] = out[c].where(out[c] != null_mark, None)
        out["_total"] = False
        yield out

    return df.select(*keys, weight).mapInPandas(summarize, schema)


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], weight: str, share: float, epsilon: float
) -> DataFrame:
    """Groups whose weight is at least `share` of the total, with estimates.

    Every group at or above `share` is reported, none below
    `share - epsilon`, and each estimate is within `epsilon` of the total of
    its true weight. Only the small summaries are shuffled.
    """
    k = int(1.0 / epsilon) + 1
    # The summaries are small; checkpointing them lets the total and the
    # counters come from one pass over the input.
    summaries = checkpointed(partition_summaries(df, keys, weight, k))
    total = summaries.where(F.col("_total")).agg(F.sum("_w").alias("t")).first()["t"] or 0.0
    merged = summaries.where(~F.col("_total")).groupBy(*keys).agg(F.sum("_w").alias("estimativa"))
    cutoff = (share - 1.0 / (k + 1)) * total
    return merged.where(F.col("estimativa") >= F.lit(cutoff))
