"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    The table is counted first (one small job); above `max_rows` it is left
    to Spark's planner, which shuffles both sides instead.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def join_favorite(totals: DataFrame, favorites: DataFrame, key: str = "cliente_id") -> DataFrame:
    """Inner equi-join of per-customer totals with their favourite store.

    Rows with a NULL key never match, so they drop out.
    """
    return totals.join(favorites, key, "inner")
