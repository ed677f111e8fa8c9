"""Jobs that read, reconcile, audit and write the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostmart.config import (
    CANONICAL_COLUMNS,
    HISTORICAL_SOURCE,
    RECENT_COLUMNS,
    RECENT_SOURCE,
    RECENT_TO_CANONICAL,
)
from frostmart.jobs.common import job_output, job_warehouse, staged_sales, staged_weather, write_table
from frostmart.operators import schema as schema_ops
from frostmart.operators.column_matching import column_mapping_candidates
from frostmart.operators.sets import concat_by_name, dedup_exact, union_sources
from frostmart.plans import quality
from frostmart.plans.staging import STAGED_SALES_COLUMNS, canonical_sales, stage_sales_by_source, stage_source
from frostmart.plans.warehouse import load_raw_sales
from frostmart.sources.catalog import Warehouse
from frostmart.sources.csv_sink import as_export_text, csv_write
from frostmart.sources.exports import (
    aliases_from_mappings,
    csv_scan_aliases,
    csv_scan_mapped,
    csv_scan_positional,
    csv_scan_raw,
    read_export,
)
from frostmart.sources.inputs import InputFolder


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, folder)
    return inputs.vendas_historico(), inputs.vendas_recentes()


def load_raw_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write both exports to raw text tables; rows and header per source."""
    historico, recentes = _sources(spark, folder)
    return load_raw_sales(job_warehouse(spark), historico, recentes)


def csv_scan_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    """The historical export as text under its own header, NA tokens NULL."""
    return csv_scan_raw(read_export(spark, InputFolder(spark, folder).path("vendas_historico")))


def csv_scan_mapped_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recent export bound by header name to the canonical layout."""
    raw = read_export(spark, InputFolder(spark, folder).path("vendas_recentes"))
    return csv_scan_mapped(raw, RECENT_TO_CANONICAL)


def csv_scan_positional_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recent export bound by position to canonical names (drift-blind)."""
    raw = read_export(spark, InputFolder(spark, folder).path("vendas_recentes"))
    return csv_scan_positional(raw, CANONICAL_COLUMNS)


def csv_scan_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports, each canonical field from whichever alias header exists."""
    historico, recentes = _sources(spark, folder)
    aliases = aliases_from_mappings([RECENT_TO_CANONICAL])
    return csv_scan_aliases([historico, recentes], aliases)


def schema_diff_job(spark: SparkSession, folder: str, renamed: bool = False) -> DataFrame:
    """Column names present in only one of the two exports."""
    historico, recentes = _sources(spark, folder)
    if renamed:
        recentes = schema_ops.rename_by_mapping(recentes, RECENT_TO_CANONICAL)
    return schema_ops.schema_diff(spark, historico, recentes, HISTORICAL_SOURCE, RECENT_SOURCE)


def drift_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """By-name versus by-position bindings of both exports, whole tables."""
    historico, recentes = _sources(spark, folder)
    return schema_ops.drift_audit(historico, HISTORICAL_SOURCE, None, CANONICAL_COLUMNS).unionByName(
        schema_ops.drift_audit(recentes, RECENT_SOURCE, RECENT_TO_CANONICAL, CANONICAL_COLUMNS)
    )


def union_sources_job(spark: SparkSession, folder: str, dedup: str = "per_source") -> DataFrame:
    """Both sources under canonical names, repeats removed within each source."""
    historico, recentes = _sources(spark, folder)
    return union_sources(
        [canonical_sales(historico), canonical_sales(recentes, RECENT_TO_CANONICAL)], dedup
    )


def concat_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources stacked by column name, values untouched, every row kept."""
    historico, recentes = _sources(spark, folder)
    renamed = schema_ops.rename_by_mapping(recentes, RECENT_TO_CANONICAL)
    return concat_by_name([historico, renamed]).select(*CANONICAL_COLUMNS)


def dedup_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """The historical export without exact repeats, values as given."""
    historico, _ = _sources(spark, folder)
    return dedup_exact(historico)


def dedup_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, staged rows and repeats removed by staging."""
    historico, recentes = _sources(spark, folder)
    return quality.dedup_reconciliation([historico, recentes], staged_sales(spark, folder))


def sales_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Planted-defect counts per raw source."""
    historico, recentes = _sources(spark, folder)
    return quality.sales_quality_profile(canonical_sales(historico), HISTORICAL_SOURCE).unionByName(
        quality.sales_quality_profile(canonical_sales(recentes, RECENT_TO_CANONICAL), RECENT_SOURCE)
    )


def _both_canonical(spark: SparkSession, folder: str) -> DataFrame:
    historico, recentes = _sources(spark, folder)
    return canonical_sales(historico).unionByName(canonical_sales(recentes, RECENT_TO_CANONICAL))


def raw_date_shapes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw sale-date text with its shape and parsed date."""
    texts = _both_canonical(spark, folder).select(F.col("data_venda").alias("texto"))
    return quality.raw_date_shapes(texts)


def lenient_age_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw age text with the integer age staging gives it."""
    texts = _both_canonical(spark, folder).select(F.col("idade_cliente").alias("texto"))
    return quality.lenient_age_parse(texts)


def _tagged_canonical(spark: SparkSession, folder: str) -> DataFrame:
    historico, recentes = _sources(spark, folder)
    return canonical_sales(historico).withColumn("fonte", F.lit(HISTORICAL_SOURCE)).unionByName(
        canonical_sales(recentes, RECENT_TO_CANONICAL).withColumn("fonte", F.lit(RECENT_SOURCE))
    )


SALES_QUARANTINE = "quarentena_vendas"


def strict_cast_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, NULL and invalid cells of the numeric columns before staging.

    The offending rows, with their source table, replace the
    `quarentena_vendas` table; staging itself fails on any of them.
    """
    write_table(spark, quality.invalid_numeric_rows(_tagged_canonical(spark, folder)), SALES_QUARANTINE)
    return quality.strict_cast_validation(_both_canonical(spark, folder))


def cross_source_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows present in both exports, which staging keeps twice."""
    historico, recentes = _sources(spark, folder)
    return quality.cross_source_overlap(
        canonical_sales(historico), canonical_sales(recentes, RECENT_TO_CANONICAL)
    )


def weather_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """City-days of staged weather with more than one row."""
    return quality.weather_key_conflicts(staged_weather(spark, folder))


def sales_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export staged sales as a headed CSV folder and read it back as text."""
    path = job_output(spark, "stg_vendas_csv")
    text = as_export_text(staged_sales(spark, folder), money_columns=("preco_unitario", "receita_brl"))
    csv_write(text, path, STAGED_SALES_COLUMNS)
    return read_export(spark, path, "csv", keep_empty=True)


def apply_schema_drift_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the historical export in the drifted recent layout and read it back."""
    historico, _ = _sources(spark, folder)
    drifted = schema_ops.apply_schema_drift(historico, RECENT_TO_CANONICAL, RECENT_COLUMNS)
    path = job_output(spark, "vendas_historico_drifted_csv")
    csv_write(drifted, path)
    return read_export(spark, path, "csv", keep_empty=True)


def table_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged weather to `raw.clima_tipado` twice; the table holds one copy."""
    wh = job_warehouse(spark)
    weather = staged_weather(spark, folder)
    wh.overwrite(weather, "raw.clima_tipado")
    wh.overwrite(weather, "raw.clima_tipado")
    return wh.table("raw.clima_tipado")


def merge_recent_into_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the historical source, then merge the recent export by replacing
    only the recent source's partition; the merge is run twice to show it is
    idempotent."""
    historico, recentes = _sources(spark, folder)
    wh = job_warehouse(spark)
    table = "stg_vendas_por_fonte"
    empty_recent = recentes.limit(0)
    wh.overwrite(stage_sales_by_source(historico, empty_recent), table, parts_by="fonte")
    for _ in range(2):
        merge_source(wh, table, RECENT_SOURCE, stage_source(recentes, RECENT_SOURCE, RECENT_TO_CANONICAL))
    return wh.table(table)


def merge_source(wh: Warehouse, table: str, source: str, staged: DataFrame) -> None:
    """Replace the rows of `source` in a table kept in parts by `fonte` with `staged`, which may
    be empty. Files of other sources stay as they are."""
    with wh.publication() as new:
        new.write(staged, table, parts_by="fonte", replaced=[source])


def invalid_numeric_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows whose units, price or revenue text would fail staging,
    with their source table and the offending columns."""
    return quality.invalid_numeric_rows(_tagged_canonical(spark, folder))


def column_mapping_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Known columns that each column of the recent export may hold, judged by its values."""
    historico, recentes = _sources(spark, folder)
    return column_mapping_candidates(csv_scan_raw(recentes), csv_scan_raw(historico))
