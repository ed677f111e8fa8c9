"""Estimates checked against brute-force answers and held-out accuracy."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from frostmart.jobs.common import daily_mart, staged_sales, staged_weather
from frostmart.operators.sketches import heavy_hitters
from frostmart.plans import analyses, estimates
from frostmart.plans.forecast import revenue_forecast, store_day_features


def test_heavy_hitters_against_exact_counts(spark):
    # Skewed made-up weights: three heavy keys and a long tail.
    rows = [("h1", 50)] * 40 + [("h2", 30)] * 40 + [("h3", 9)] * 40 + [(f"t{i}", 1) for i in range(3000)] + [(None, 20)] * 10
    df = spark.createDataFrame(rows, "k string, w int").repartition(7)
    total = sum(w for _, w in rows)
    exact = pd.DataFrame(rows, columns=["k", "w"]).groupby("k", dropna=False)["w"].sum()
    eps = 0.0025
    got = {r.k: r.estimativa for r in heavy_hitters(df, ["k"], "w", 0.05, eps).collect()}
    for key, weight in exact.items():
        key = None if pd.isna(key) else key
        if weight >= 0.05 * total:
            assert key in got
        if weight < (0.05 - eps) * total:
            assert key not in got
    for key, est in got.items():
        true = exact[key] if key is not None else exact[exact.index.isna()].iloc[0]
        assert abs(est - true) <= eps * total


def test_approx_top_flavor_pairs_bounds(spark, small):
    sales = staged_sales(spark, small)
    exact = {(r.produto, r.sabor): r.u for r in sales.groupBy("produto", "sabor").agg(F.sum("unidades_vendidas").alias("u")).collect()}
    total = sum(v for v in exact.values() if v)
    got = {(r.produto, r.sabor): r.unidades_aprox for r in estimates.approx_top_flavor_pairs(sales).collect()}
    for key, units in exact.items():
        if units >= 0.05 * total:
            assert key in got
        if units < 0.04 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * total


def test_approx_distinct_within_bounds(spark, small):
    sales = staged_sales(spark, small)
    exact = {r.loja_id: r.n for r in sales.groupBy("loja_id").agg(F.countDistinct("cliente_id").alias("n")).collect()}
    for r in analyses.approx_distinct_customers_by_store(sales).collect():
        assert abs(r.clientes_aprox - exact[r.loja_id]) <= 0.05 * max(exact[r.loja_id], 1)


def test_quantile_rank_error(spark, small):
    mart = daily_mart(spark, small)
    q = {r.faixa_temperatura: r for r in analyses.approx_revenue_quantiles_by_band(mart).collect()}
    pdf = mart.select("faixa_temperatura", "receita_total_brl").toPandas().dropna()
    for band, group in pdf.groupby("faixa_temperatura"):
        values = group["receita_total_brl"]
        for frac, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = q[band][name]
            assert (values < v).mean() <= frac + 0.01
            assert (values <= v).mean() >= frac - 0.01


def test_anomalies_match_pandas(spark, small):
    sales = staged_sales(spark, small)
    got = {(r.loja_id, r.data_venda): r.score for r in estimates.store_day_anomalies(sales).collect()}
    daily = estimates.daily_store_revenue(sales).toPandas()
    expected = {}
    for store, g in daily.groupby("loja_id"):
        m = g["receita_total_brl"].median()
        d = (g["receita_total_brl"] - m).abs().median()
        if d == 0:
            continue
        for _, row in g.iterrows():
            score = (row["receita_total_brl"] - m) / (1.4826 * d)
            if abs(score) > 3.5:
                expected[(store, row["data_venda"])] = score
    assert set(got) == set(expected)
    for key in got:
        assert abs(got[key] - expected[key]) < 1e-9


def test_forecast_beats_store_mean(spark, small):
    sales, weather = staged_sales(spark, small), staged_weather(spark, small)
    predicted = revenue_forecast(sales, weather).toPandas()
    feats = store_day_features(sales, weather).toPandas()
    train = feats[feats["data_venda"] < pd.Timestamp("2026-08-01").date()]
    test = feats[feats["data_venda"] >= pd.Timestamp("2026-08-01").date()]
    test = test[test["loja_id"].isin(train["loja_id"])].dropna(subset=["receita_total_brl"])
    merged = test.merge(predicted, on=["loja_id", "data_venda"])
    assert len(merged) == len(test)
    assert (merged["receita_prevista_brl"] >= 0).all()
    means = train.groupby("loja_id")["receita_total_brl"].mean()
    store_mean_error = (test["loja_id"].map(means) - test["receita_total_brl"]).abs().mean()
    model = (merged["receita_prevista_brl"] - merged["receita_total_brl"]).abs().mean()
    assert model <= store_mean_error + 1e-9


def test_forecast_of_days_without_revenue(spark):
    rows = [("LJ1", f"2026-07-{day:02}", "10.00") for day in range(1, 31)] + [("LJ1", "2026-07-31", None), ("LJ1", "2026-08-01", None)]
    sales = spark.createDataFrame(rows, "loja_id string, dia string, receita string").selectExpr(
        "loja_id", "'Recife' cidade", "date(dia) data_venda", "cast(receita as decimal(12,2)) receita_brl"
    )
    weather = spark.createDataFrame([], "cidade string, data date, temp_max_c double, temp_min_c double, precipitacao_mm double")
    found = revenue_forecast(sales, weather).collect()
    assert [(str(r.data_venda), round(r.receita_prevista_brl, 2)) for r in found] == [("2026-08-01", 10.0)]


def test_segments_cover_identified_customers(spark, small):
    sales = staged_sales(spark, small)
    seg = estimates.customer_segments(sales)
    ids = sales.where(F.col("cliente_id").isNotNull()).select("cliente_id").distinct()
    assert seg.count() == ids.count()
    assert {r.segmento for r in seg.select("segmento").distinct().collect()} <= {"campeao", "fiel", "ticket_alto", "ocasional", "regular"}
