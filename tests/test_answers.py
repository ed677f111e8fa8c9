"""Heat effect, column guesses, complete weather, city spellings and customers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostmart.functions.numbers import exact_mean, money_total_sum
from frostmart.operators.column_matching import column_mapping_candidates
from frostmart.plans.customers import customer_profiles, customers_by_period, daily_customer_summaries, distinct_customers

MART = "data_venda date, loja_id string, temp_max_c double, precipitacao_mm double, receita_total_brl double"
DAY = lambda n: dt.date(2026, 6, 1) + dt.timedelta(days=n)


def dense_fit(rows):
    """Coefficients and errors of both effects from the full table of regressors; null if undetermined."""
    rows = [r for r in rows if None not in r]
    stores = sorted({r[1] for r in rows})
    x = np.array([[r[2], r[3], *[r[1] == s for s in stores], *[r[0].weekday() == d for d in range(7)]] for r in rows], float)
    y = np.array([r[4] for r in rows])
    fit, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    null = np.linalg.svd(x)[2][rank:]
    freedom = len(rows) - rank
    found = []
    for i in (0, 1):
        if np.abs(null[:, i]).max(initial=0) > 1e-6:
            found.append((None, None))
        else:
            error = np.sqrt(((y - x @ fit) ** 2).sum() / freedom * np.linalg.pinv(x.T @ x, rcond=1e-12)[i, i]) if freedom else None
            found.append((fit[i], error))
    return found, len(rows)


def mart_rows(case):
    rng = Random(4)
    rows = []
    for n, store in product(range(30), ("a", "b", "c")):
        temperature = rng.uniform(10, 35)
        rain = {"dry": 0.0, "follows heat": 50 - temperature}.get(case, rng.choice([0.0, 0.0, 4.5, 20.0]))
        revenue = 1000 * (store == "b") + 12 * temperature - 3 * rain + 200 * (n % 7 == 5) + rng.gauss(0, 30)
        rows.append((DAY(n), store, temperature, rain, revenue))
    if case == "one store day":
        return rows[:1]
    if case == "no freedom":
        return [(DAY(n), "a", t, r, v) for n, t, r, v in ((0, 20.0, 1.0, 5.0), (7, 25.0, 1.0, 9.0))]
    return rows + [(DAY(3), None, 20.0, 0.0, 9e9), (DAY(3), "a", None, 0.0, 9e9), (None, "a", 1.0, 0.0, 9e9)]


def test_column_guesses(spark):
    new = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", None), ("x", "2")], "n1 string, n2 string")
    known = spark.createDataFrame([("1", "a", "z"), ("2", "b", "a"), ("3", None, "a")], "k1 string, k2 string, k3 string")
    expected = [("n1", "k2", 2, 2 / 3, 1), ("n1", "k3", 1, 1 / 4, 2), ("n2", "k1", 2, 2 / 3, 1)]
    assert sorted(map(tuple, column_mapping_candidates(new, known).collect())) == expected
    again = column_mapping_candidates(new.union(new).toDF("q", "n2").select("n2", "q"), known.union(known))
    assert sorted(map(tuple, again.collect())) == [("n2", *expected[2][1:]), *[("q", *e[1:]) for e in expected[:2]]]
    assert column_mapping_candidates(new.limit(0), known).count() == 0


def test_customer_profiles(spark):
    rows = [("c1", "Zoé", 30, "F"), ("c1", "Zoé", 31, None), ("c1", "ana", None, None), ("c1", "ana", 31, "M"), ("c1", None, 30, None),
            ("c2", None, None, None), (None, "nobody", 1, "F")]
    found = customer_profiles(spark.createDataFrame(rows, "cliente_id string, nome_cliente string, idade_cliente int, genero_cliente string"))
    assert sorted(map(tuple, found.collect())) == [("c1", "Zoé", 30, "F", 5, 5, 5), ("c2", None, None, None, 1, 3, 0)]


def test_customers_of_any_period(spark):
    rng = Random(9)
    rows = [(DAY(rng.randrange(40)), rng.choice(["a", "b"]), f"c{int(rng.paretovariate(0.5)) % 5000}") for _ in range(20_000)]
    rows += [(DAY(0), "empty", None), (None, "a", "c1"), (DAY(1), None, "c1")]
    sales = spark.createDataFrame(rows, "data_venda date, loja_id string, cliente_id string")
    exact = {}
    for day, store, customer in rows:
        if day and store:
            for period, start in (("semana", day - dt.timedelta(days=day.weekday())), ("mes", day.replace(day=1))):
                for of in (store, None):
                    exact.setdefault((period, start, of), set()).update([customer] if customer else [])
    summaries = daily_customer_summaries(sales)
    found = {tuple(r)[:3]: r.clientes_aprox for r in customers_by_period(summaries).collect()}
    assert found.keys() == exact.keys()
    errors = [abs(found[k] - len(v)) / max(len(v), 1) for k, v in exact.items()]
    assert max(errors) <= 0.15 and np.mean(np.array(errors) <= 0.05) >= 0.95 and found["semana", DAY(0), "empty"] == 0
    three_days = distinct_customers(summaries.where(F.col("data_venda").between(DAY(4), DAY(6)) & (F.col("loja_id") == "a")), [])
    n = len({c for d, s, c in rows if d and DAY(4) <= d <= DAY(6) and s == "a"})
    assert three_days.first()[0] == pytest.approx(n, rel=0.05)


def test_means_are_rounded_once(spark):
    # 20,001 days with a mean of 10.00499975 and its opposite; a mean rounded in between would give 10.01.
    days = spark.range(20_001).selectExpr("if(id < 5, 9.98, 10.005) v", "id")
    total, count = money_total_sum(F.col("v")), F.count("v")
    row = days.agg(exact_mean(total, count), exact_mean(-total, count)).first()
    assert tuple(row) == (10.0, -10.0)
    ties = spark.createDataFrame([("0.01", 2), ("-0.01", 2), ("0.05", 10), ("1.00", 3), ("7.00", 0)], "t string, n long")
    assert [r[0] for r in ties.select(exact_mean(F.col("t").cast("decimal(28,4)"), F.col("n"))).collect()] == [0.01, -0.01, 0.01, 0.33, None]
