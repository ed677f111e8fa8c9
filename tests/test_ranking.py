"""Positions, top-n and favourites against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from frostmart.operators.ranking import most_frequent_per_group, top_n_per_group, with_sorted_position


def test_sorted_position_equals_row_number(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "x int, y string, id int").repartition(13)
    order = [F.col("x").desc_nulls_last(), F.col("y").asc_nulls_last(), F.col("id")]
    got = {r.id: r.posicao for r in with_sorted_position(df, order).collect()}
    expected = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_most_frequent_ties_and_nulls(spark):
    rows = [("c1", "B"), ("c1", "A"), ("c2", None), ("c2", None), ("c2", "Z"), ("c3", None), ("c3", "Q")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: (r.v, r.n) for r in most_frequent_per_group(df, "k", "v").collect()}
    assert got == {"c1": ("A", 1), "c2": (None, 2), "c3": ("Q", 1)}


def test_top_n_keeps_at_most_n_without_expanding_ties(spark):
    rows = [("g", 5, "a"), ("g", 5, "b"), ("g", 5, "c"), ("g", 1, "d"), ("h", 2, "e")]
    df = spark.createDataFrame(rows, "g string, v int, name string")
    out = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("name")], 2).collect()
    assert sorted((r.g, r.name, r.posicao) for r in out) == [("g", "a", 1), ("g", "b", 2), ("h", "e", 1)]


def test_filters_and_flags(spark):
    from frostmart.operators.filters import (
        filter_compare, filter_flagged, filter_missing, flag_outliers, preview, sort_rows,
    )

    df = spark.createDataFrame([(50, "pix"), (51, ""), (None, None), (500, "voucher")], "u int, p string")
    flagged = flag_outliers(df, "u", 50, "suspeita")
    assert [r.suspeita for r in flagged.collect()] == [False, True, None, True]
    assert filter_flagged(flagged, "suspeita").count() == 2
    assert filter_missing(df, "p").count() == 2
    assert filter_missing(df, "u").count() == 1
    assert [r.p for r in filter_compare(df, "p", not_in=["pix", "cartao", "dinheiro"]).collect()] == ["", "voucher"]
    assert [r.u for r in filter_compare(df, "u", above=50).collect()] == [51, 500]
    assert [r.u for r in sort_rows(df, [("u", "desc")]).collect()] == [500, 51, 50, None]
    assert [r.u for r in preview(df, 2, [F.col("u").asc_nulls_last()]).collect()] == [50, 51]


def test_favorite_join_and_any_value(spark):
    from frostmart.operators.aggregates import group_any_value
    from frostmart.operators.joins import broadcast_if_small, join_favorite

    totals = spark.createDataFrame([("c1", 3), (None, 1)], "cliente_id string, n int")
    favorites = spark.createDataFrame([("c1", "LJ1"), (None, "LJ2")], "cliente_id string, loja string")
    assert [tuple(r) for r in join_favorite(totals, broadcast_if_small(favorites)).collect()] == [("c1", 3, "LJ1")]
    names = spark.createDataFrame([("c1", None), ("c1", "Bia"), ("c1", "Ana")], "k string, nome string")
    assert [tuple(r) for r in group_any_value(names, ["k"], "nome").collect()] == [("c1", "Ana")]


def test_store_ranks_share_ties_and_end_with_null(spark):
    from frostmart.plans.analyses import store_rank_comparison

    # Made-up store days: LJ1 and LJ2 tie on revenue, LJ4 has none.
    days = [("LJ1", 60.0, 2), ("LJ1", 40.0, 3), ("LJ2", 100.0, 4), ("LJ3", 30.0, 1), ("LJ4", None, 2)]
    daily = spark.createDataFrame(days, "loja_id string, receita_total_brl double, qtd_transacoes long")
    found = {r.loja_id: (r.rank_receita, r.rank_ticket) for r in store_rank_comparison(daily).collect()}
    assert found == {"LJ1": (1, 3), "LJ2": (1, 2), "LJ3": (3, 1), "LJ4": (4, 4)}


def test_customers_return_in_later_weeks(spark):
    from frostmart.plans.analyses import customer_retention_by_store

    # Made-up purchases; 2026-06-01 is a Monday.
    bought = [("LJ1", "a", "2026-06-01"), ("LJ1", "a", "2026-06-07"), ("LJ1", "a", "2026-06-15"), ("LJ1", "b", "2026-06-03"),
              ("LJ1", "c", "2026-06-08"), ("LJ2", "a", "2026-06-15"), ("LJ1", None, "2026-06-01"), ("LJ1", "d", None)]
    sales = spark.createDataFrame(bought, "loja_id string, cliente_id string, data_venda string").withColumn(
        "data_venda", F.to_date("data_venda")
    )
    found = {(r.loja_id, str(r.semana_inicial), r.semanas_depois): (r.clientes, r.taxa)
             for r in customer_retention_by_store(sales).collect()}
    assert found == {
        ("LJ1", "2026-06-01", 0): (2, 1.0), ("LJ1", "2026-06-01", 2): (1, 0.5),
        ("LJ1", "2026-06-08", 0): (1, 1.0), ("LJ2", "2026-06-15", 0): (1, 1.0),
    }
