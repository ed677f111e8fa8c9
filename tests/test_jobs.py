"""Whole-table jobs: exports, warehouse refresh, merges and streams on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from frostmart.config import CANONICAL_COLUMNS, RECENT_COLUMNS
from frostmart.jobs import ingest
from frostmart.jobs.common import daily_mart, staged_sales
from frostmart.sources.inputs import InputFolder
from tests.compare import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    return not diff(a.columns, rows(a), b.columns, rows(b))


def test_drift_export_round_trip(spark, small):
    back = ingest.apply_schema_drift_export_job(spark, small)
    hist = InputFolder(spark, small).vendas_historico()
    assert back.columns == list(RECENT_COLUMNS)
    renamed = back.select(*[F.col(src).alias(dst) for src, dst in zip(RECENT_COLUMNS, [
        "cliente_id", "nome_cliente", "data_venda", "loja_id", "cidade", "produto", "sabor",
        "unidades_vendidas", "preco_unitario", "receita_brl", "forma_pagamento", "idade_cliente", "genero_cliente",
    ])]).select(*CANONICAL_COLUMNS)
    assert same(renamed, hist)


def test_sales_csv_export_renders_text(spark, small):
    back = ingest.sales_csv_export_job(spark, small)
    staged = staged_sales(spark, small)
    assert back.count() == staged.count()
    sample = back.where(F.col("receita_brl").isNotNull()).first()
    assert len(sample["receita_brl"].split(".")[1]) == 2
    assert set(r[0] for r in back.select("unidades_suspeitas").distinct().collect()) <= {"true", "false", None}


def test_merge_recent_replaces_only_recent_rows(spark, small):
    merged = ingest.merge_recent_into_staging_job(spark, small)
    assert same(merged.drop("fonte"), staged_sales(spark, small))
    again = ingest.merge_recent_into_staging_job(spark, small)
    assert same(again, merged)


def test_model_jobs_replace_their_tables(spark, small):
    from frostmart.jobs import sales as sales_jobs
    from frostmart.jobs.common import job_warehouse

    first = sales_jobs.stage_sales_job(spark, small).count()
    second = sales_jobs.stage_sales_job(spark, small).count()
    assert first == second == staged_sales(spark, small).count()
    assert job_warehouse(spark).table("stg_vendas").count() == first
    sales_jobs.mart_daily_store_weather_job(spark, small)
    assert same(job_warehouse(spark).table("mart_vendas_clima"), daily_mart(spark, small))


def test_quarantine_tables_are_written(spark, small):
    from frostmart.jobs import ingest as ingest_jobs
    from frostmart.jobs import weather as weather_jobs
    from frostmart.jobs.common import job_warehouse

    weather_jobs.weather_fetch_parse_job(spark, small)
    reasons = {r.motivo for r in job_warehouse(spark).table("quarentena_clima").collect()}
    assert reasons <= {"no response", "status", "no daily", "unequal lengths"} and reasons
    ingest_jobs.strict_cast_validation_job(spark, small)
    assert job_warehouse(spark).table("quarentena_vendas").count() == 0
