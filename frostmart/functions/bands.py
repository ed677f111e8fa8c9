"""Temperature bands on the daily maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostmart.config import TEMPERATURE_EDGES, TEMPERATURE_LABELS


def temperature_band(
    t: Column,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    labels: Sequence[str] = TEMPERATURE_LABELS,
    null_label: str | None = None,
) -> Column:
    """The first label whose upper edge exceeds `t`, else the last label.

    A NULL temperature falls through to the last label, as does a value equal
    to the top edge; pass `null_label` to give NULL its own label instead.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one label more than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be ascending")
    expr = None
    if null_label is not None:
        expr = F.when(t.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        cond = t < F.lit(float(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
