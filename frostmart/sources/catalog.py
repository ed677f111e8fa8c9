"""The warehouse: tables below one folder, replaced together, listed and counted.

A manifest in the warehouse's folder says where the files of each table are.
Writers put new files beside the old ones and then add the next manifest, so
all tables of a publication change at once, and a failed one changes nothing.
Any application that knows the folder finds the tables. The session catalog
points to them too, for SQL; of two warehouses it knows the tables last published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from frostmart.config import MAIN_NAMESPACE
from frostmart.sources.files import list_names, read_small, remove_own, write_small

#: Part of a table that is not divided, and of rows without a value to divide by.
WHOLE, NO_VALUE = "", "none"
_PART = "_part"
_COMPRESSION = "zstd"  # smaller files than Spark's default


def split_name(name: str, default_namespace: str = MAIN_NAMESPACE) -> tuple[str, str]:
    if "." in name:
        ns, table = name.split(".", 1)
        return ns, table
    return default_namespace, name


class TableMissingError(LookupError):
    """The warehouse has no table of this name."""


class Warehouse:
    """Tables of the raw, staging and mart layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str, main_namespace: str = MAIN_NAMESPACE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.main_namespace = main_namespace
        self._made: set[str] = set()
        self._manifests: set[int] = set()

    def qualified(self, name: str) -> str:
        return ".".join(split_name(name, self.main_namespace))

    def path(self, name: str) -> str:
        ns, table = split_name(name, self.main_namespace)
        return f"{self.root}/{ns}.db/{table}"

    def manifest(self) -> tuple[int, dict[str, dict]]:
        """Number of the latest manifest, and the schema and files of every table."""
        found = [int(name.removesuffix(".json")) for name in list_names(self.spark, f"{self.root}/manifests") if name.endswith(".json")]
        if not found:
            return 0, {}
        return max(found), json.loads(read_small(self.spark, self._manifest_path(max(found))))

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/manifests/{number:012d}.json"

    def publication(self) -> Publication:
        """Tables to replace together: `with warehouse.publication() as new: new.write(...)`."""
        return Publication(self)

    def overwrite(self, df: DataFrame, name: str, parts_by: str | None = None) -> str:
        """Replace one table, once all its rows are written; its full name."""
        with self.publication() as new:
            new.write(df, name, parts_by)
        return self.qualified(name)

    def table(self, name: str) -> DataFrame:
        """The table as last published in this warehouse."""
        return self._read(self.manifest()[1], name)

    def names(self, namespaces: Sequence[str]) -> list[tuple[str, str]]:
        """(namespace, table) of all tables in the namespaces, in order."""
        return sorted(split for name in self.manifest()[1] if (split := split_name(name))[0] in namespaces)

    def _read(self, tables: dict[str, dict], name: str) -> DataFrame:
        entry = tables.get(self.qualified(name))
        if entry is None:
            raise TableMissingError(f"no table {self.qualified(name)} in the warehouse at {self.root}")
        schema = StructType.fromJson(entry["schema"])
        if not entry["parts"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{at}" for at in entry["parts"].values()])

    def register(self, names: Iterable[str] | None = None) -> None:
        """Point the session catalog to this warehouse's tables, for SQL. Tables kept in parts are left out."""
        tables = self.manifest()[1]
        for name in tables if names is None else names:
            ns, table = split_name(name)
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}.db'")
            self.spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{table}`")
            if list(tables[name]["parts"]) == [WHOLE]:
                self.spark.catalog.createTable(f"`{ns}`.`{table}`", f"{self.root}/{tables[name]['parts'][WHOLE]}", "parquet")


class Publication:
    """New versions of tables that a warehouse shows together, when the `with` block ends.

    If the block fails, the files written are removed and every table stays as
    it was. Replaced files are removed if the same `Warehouse` object has
    written them; those of earlier applications stay for the warehouse's owner.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.number, self.tables = warehouse.manifest()
        self.before = dict(self.tables)
        self.written: list[str] = []

    def __enter__(self) -> Publication:
        return self

    def table(self, name: str) -> DataFrame:
        """The table as this publication will show it."""
        return self.warehouse._read(self.tables, name)

    def write(
        self, df: DataFrame, name: str, parts_by: str | None = None, replaced: Iterable[str] | None = None
    ) -> DataFrame:
        """Write a table's new rows and return them as written.

        With `parts_by`, rows are kept in one part per value of this column, as
        short plain text such as a date (null: 'none'). `replaced` then names
        the parts to replace, with rows or without; files of all other parts stay as they are.
        """
        wh = self.warehouse
        full = wh.qualified(name)
        at = f"{wh.path(name)}-{uuid.uuid4().hex[:12]}".removeprefix(f"{wh.root}/")
        self.written.append(at)
        if parts_by is None:
            df.write.parquet(f"{wh.root}/{at}", compression=_COMPRESSION)
            parts = {WHOLE: at}
        else:
            part = F.coalesce(F.col(parts_by).cast("string"), F.lit(NO_VALUE))
            df.withColumn(_PART, part).write.partitionBy(_PART).parquet(f"{wh.root}/{at}", compression=_COMPRESSION)
            folders = [n for n in list_names(wh.spark, f"{wh.root}/{at}") if n.startswith(f"{_PART}=")]
            parts = {n.removeprefix(f"{_PART}="): f"{at}/{n}" for n in folders}
            if replaced is not None:
                stay = self.tables[full]["parts"].items()
                parts = {k: v for k, v in stay if k not in set(replaced)} | parts
        self.tables = self.tables | {full: {"schema": df.schema.jsonValue(), "parts": parts}}
        return self.table(name)

    def __exit__(self, kind, error, trace) -> None:
        wh = self.warehouse
        if kind is not None:
            for at in self.written:
                remove_own(wh.spark, f"{wh.root}/{at}")
            return
        write_small(wh.spark, wh._manifest_path(self.number + 1), json.dumps(self.tables, indent=1))
        changed = [name for name, entry in self.tables.items() if entry != self.before.get(name)]
        wh.register(changed)
        used = {at for entry in self.tables.values() for at in entry["parts"].values()}
        for entry in self.before.values():
            for at in set(entry["parts"].values()) - used:
                if any(at == own or at.startswith(f"{own}/") for own in wh._made):
                    remove_own(wh.spark, f"{wh.root}/{at}")
        if self.number in wh._manifests:
            remove_own(wh.spark, wh._manifest_path(self.number))
        wh._manifests = {self.number + 1}
        wh._made.update(self.written)


LIST_SCHEMA = StructType(
    [
        StructField("esquema", StringType(), False),
        StructField("tabela", StringType(), False),
        StructField("posicao", IntegerType(), False),
    ]
)


def list_tables(spark: SparkSession, namespaces: Sequence[str], root: str | None = None) -> DataFrame:
    """User tables of the namespaces, ordered by namespace and name.

    With `root`, those of the warehouse in this folder; else those of the
    session catalog, without views and temporary tables.
    """
    if root is not None:
        found = Warehouse(spark, root).names(namespaces)
    else:
        found = sorted(
            (ns, t.name)
            for ns in namespaces if spark.catalog.databaseExists(ns)
            for t in spark.catalog.listTables(ns) if not t.isTemporary and (t.tableType or "").upper() != "VIEW"
        )
    rows = [(ns, name, i + 1) for i, (ns, name) in enumerate(found)]
    return spark.createDataFrame(rows, LIST_SCHEMA)


COUNT_SCHEMA = StructType(
    [
        StructField("esquema", StringType(), False),
        StructField("tabela", StringType(), False),
        StructField("linhas", LongType(), False),
    ]
)


def table_row_counts(spark: SparkSession, namespaces: Sequence[str], root: str | None = None) -> DataFrame:
    """Row count of every table that `list_tables` finds, as one DataFrame."""
    listed = list_tables(spark, namespaces, root).collect()
    read = spark.table if root is None else Warehouse(spark, root).table
    parts = [
        read(f"{r['esquema']}.{r['tabela']}").agg(
            F.lit(r["esquema"]).alias("esquema"),
            F.lit(r["tabela"]).alias("tabela"),
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
        )
        for r in listed
    ]
    if not parts:
        return spark.createDataFrame([], COUNT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
