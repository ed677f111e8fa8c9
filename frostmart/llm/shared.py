"""Steps that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from frostmart.session import new_run_folder

#: Rows of a narrow key table (a few numbers each) that are sent to every executor at most.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the cluster's shared folder.

    Later steps read what they need of it instead of computing it again, also
    when an executor that took part is lost.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(keys: DataFrame) -> DataFrame:
    """`keys`, a written table of narrow rows, marked for broadcast if it is small enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """`docs` with columns named kept_0, kept_1, ..., and the new name of each old one.

    An operator can then add columns of its own, whatever names the caller's have.
    """
    names = {name: f"kept_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names
