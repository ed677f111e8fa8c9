"""Staging and mart rules on small hand-built exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from frostmart.config import CANONICAL_COLUMNS, RECENT_TO_CANONICAL
from frostmart.plans.marts import mart_customers, mart_daily_store_weather, mart_flavor_temperature
from frostmart.plans.staging import stage_sales, stage_weather

INVERSE = {v: k for k, v in RECENT_TO_CANONICAL.items()}


def sale(**kw):
    # Made-up sale for the tests.
    base = dict(
        data_venda="2026-06-02", loja_id="LJ1", cidade="Alto", cliente_id="C1", nome_cliente="Ana",
        idade_cliente="30", genero_cliente="F", produto="Pote", sabor="Coco", unidades_vendidas="2",
        preco_unitario="5.00", receita_brl="10.00", forma_pagamento="pix",
    )
    base.update(kw)
    return tuple(base[c] for c in CANONICAL_COLUMNS)


def frames(spark, hist_rows, recent_rows=()):
    schema = ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
    hist = spark.createDataFrame(list(hist_rows), schema)
    recent_schema = ", ".join(f"{c} string" for c in RECENT_TO_CANONICAL)
    order = [CANONICAL_COLUMNS.index(RECENT_TO_CANONICAL[c]) for c in RECENT_TO_CANONICAL]
    recent = spark.createDataFrame([tuple(r[i] for i in order) for r in recent_rows], recent_schema)
    return hist, recent


def weather(spark, rows):
    return stage_weather(
        spark.createDataFrame(rows, "cidade string, data string, temp_max_c double, temp_min_c double, precipitacao_mm double")
    )


def test_dedup_is_per_source_and_on_raw_text(spark):
    s = sale()
    hist, recent = frames(
        spark,
        [s, s, sale(data_venda="02/06/2026"), sale(nome_cliente="NA"), sale(nome_cliente="null")],
        [s],
    )
    staged = stage_sales(hist, recent).collect()
    # s once per source, the day-first copy kept, the two NA spellings collapse.
    assert len(staged) == 4
    assert sum(1 for r in staged if r.nome_cliente is None) == 1
    assert {r.data_venda for r in staged} == {dt.date(2026, 6, 2)}


def test_global_dedup_variant(spark):
    s = sale()
    hist, recent = frames(spark, [s], [s])
    assert stage_sales(hist, recent, dedup="global").count() == 1


def test_staged_types_and_flag(spark):
    hist, recent = frames(
        spark,
        [sale(unidades_vendidas="50"), sale(unidades_vendidas="51", cliente_id="C2"), sale(idade_cliente="27.5", cliente_id="C3")],
    )
    rows = {r.cliente_id: r for r in stage_sales(hist, recent).collect()}
    assert rows["C1"].unidades_suspeitas is False
    assert rows["C2"].unidades_suspeitas is True
    assert rows["C3"].idade_cliente == 28


def test_missing_weather_counts_as_hot_and_duplicates_multiply(spark):
    hist, recent = frames(
        spark,
        [sale(), sale(cliente_id="C2", receita_brl="20.00"), sale(cidade="Baixo", cliente_id=None)],
    )
    w = weather(spark, [("Alto", "2026-06-02", 25.0, 15.0, 0.0), ("Alto", "2026-06-02", 25.0, 15.0, 0.0)])
    mart = {(r.cidade, r.faixa_temperatura): r for r in mart_daily_store_weather(stage_sales(hist, recent), w).collect()}
    alto = mart[("Alto", "20-28C")]
    assert (alto.qtd_transacoes, alto.clientes_distintos, alto.receita_total_brl) == (4, 2, 60.0)
    assert alto.ticket_medio_brl == 15.0
    baixo = mart[("Baixo", "> 28C")]
    assert (baixo.qtd_transacoes, baixo.clientes_distintos, baixo.temp_max_c) == (1, 0, None)


def test_conflicting_weather_splits_a_store_day(spark):
    hist, recent = frames(spark, [sale()])
    w = weather(spark, [("Alto", "2026-06-02", 19.0, 15.0, 0.0), ("Alto", "2026-06-02", 29.0, 15.0, 0.0)])
    bands = sorted(r.faixa_temperatura for r in mart_daily_store_weather(stage_sales(hist, recent), w).collect())
    assert bands == ["< 20C", "> 28C"]


def test_flavor_mart_sums(spark):
    hist, recent = frames(spark, [sale(), sale(cliente_id="C2", unidades_vendidas="3", receita_brl="15.00")])
    w = weather(spark, [("Alto", "2026-06-02", 30.0, 20.0, 1.0)])
    rows = mart_flavor_temperature(stage_sales(hist, recent), w).collect()
    assert [(r.faixa_temperatura, r.unidades_vendidas, r.receita_total_brl) for r in rows] == [("> 28C", 5, 25.0)]


def test_customer_mart_ties_names_and_null_ids(spark):
    hist, recent = frames(
        spark,
        [
            sale(loja_id="LJ2", nome_cliente=None),
            sale(loja_id="LJ1", nome_cliente="Bia", receita_brl="20.00"),
            sale(cliente_id=None),
        ],
    )
    rows = mart_customers(stage_sales(hist, recent)).collect()
    assert rows == [
        Row(cliente_id="C1", nome_cliente="Bia", loja_favorita="LJ1", qtd_compras=2, receita_total_brl=30.0, ticket_medio_brl=15.0)
    ]


def test_customer_mart_null_store_wins_only_a_majority(spark):
    hist, recent = frames(
        spark,
        [sale(loja_id="NA"), sale(loja_id="NA", receita_brl="11.00"), sale(loja_id="LJ9"),
         sale(cliente_id="C2", loja_id="NA"), sale(cliente_id="C2", loja_id="LJ3")],
    )
    favs = {r.cliente_id: r.loja_favorita for r in mart_customers(stage_sales(hist, recent)).collect()}
    assert favs == {"C1": None, "C2": "LJ3"}
