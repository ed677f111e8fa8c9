"""Input tables of the warehouse, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = ("vendas_historico", "vendas_recentes")
WEATHER_TABLES = (
    "clima_bruto",
    "coordenadas_cidades",
    "respostas_geocodificacao",
    "respostas_clima",
)


class InputFolder:
    """Reads the input tables kept as `<folder>/<name>.parquet`.

    With `sales_format="csv"` the two sales exports are read instead from
    headed CSV folders `<folder>/<name>.csv`, all text and by header name.
    """

    def __init__(self, spark: SparkSession, folder: str, sales_format: str = "parquet"):
        if sales_format not in ("parquet", "csv"):
            raise ValueError(f"sales_format must be 'parquet' or 'csv', not {sales_format!r}")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.sales_format = sales_format

    def path(self, name: str) -> str:
        if name in SALES_TABLES and self.sales_format == "csv":
            return f"{self.folder}/{name}.csv"
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in SALES_TABLES and self.sales_format == "csv":
            from frostmart.sources.exports import read_export

            return read_export(self.spark, self.path(name), "csv", keep_empty=True)
        return self.spark.read.parquet(self.path(name))

    def vendas_historico(self) -> DataFrame:
        return self.table("vendas_historico")

    def vendas_recentes(self) -> DataFrame:
        return self.table("vendas_recentes")

    def clima_bruto(self) -> DataFrame:
        return self.table("clima_bruto")

    def coordenadas_cidades(self) -> DataFrame:
        return self.table("coordenadas_cidades")

    def respostas_geocodificacao(self) -> DataFrame:
        return self.table("respostas_geocodificacao")

    def respostas_clima(self) -> DataFrame:
        return self.table("respostas_clima")
