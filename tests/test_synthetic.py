"""Seeded defect injection is deterministic and does what it says."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F


def clean_rows(n):
    # Made-up clean sales for the test; two rows are identical on purpose.
    rows = []
    for i in range(n):
        rows.append((f"2026-06-{1 + i % 28:02d}", f"LJ{i % 3}", "Alto", f"C{i % 40}", f"Nome {i % 40}", str(20 + i % 50),
                     "F", "Pote", "Coco", str(1 + i % 5), "5.50", f"{5.5 * (1 + i % 5):.2f}", "pix"))
    rows.append(rows[0])
    return rows


def test_generated_sales_are_deterministic_and_consistent(spark):
    from decimal import Decimal

    from frostmart.operators.generators import generate_customers, generate_sales

    # Made-up dimension tables for the test.
    stores = spark.createDataFrame([("LJ1", "Alto"), ("LJ2", "Baixo")], "loja_id string, cidade string")
    customers = generate_customers(spark, 50, 3)
    catalog = spark.createDataFrame([("Pote", "Coco", 10.0, 20.0), ("Picole", "Uva", 4.5, 6.5)],
                                    "produto string, sabor string, preco_min double, preco_max double")
    a = generate_sales(stores, customers, catalog, 9, "2026-06-01", "2026-06-10")
    b = generate_sales(stores.repartition(5), customers.repartition(3), catalog, 9, "2026-06-01", "2026-06-10")
    ra, rb = [tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]
    assert Counter(ra) == Counter(rb)
    per_day = Counter((r[1], r[0]) for r in ra)
    assert len(per_day) == 20 and all(6 <= n <= 14 for n in per_day.values())
    for r in a.collect():
        assert Decimal(r.receita_brl) == Decimal(r.unidades_vendidas) * Decimal(r.preco_unitario)
        low, high = (10, 20) if r.produto == "Pote" else (4.5, 6.5)
        assert low <= float(r.preco_unitario) <= high


def test_generated_customers_are_seeded_and_spread(spark):
    from frostmart.operators.generators import generate_customers

    n = 4000
    rows = generate_customers(spark, n, 42).collect()
    assert sorted(rows) == sorted(generate_customers(spark, n, 42).repartition(3).collect())
    assert sorted(rows) != sorted(generate_customers(spark, n, 43).collect())
    assert {r.cliente_id for r in rows} == {f"CLI{i:05d}" for i in range(1, n + 1)}
    assert all(len(r.nome_cliente.split(" ")) == 2 for r in rows)
    assert {r.idade_cliente for r in rows} == set(range(16, 73))
    assert abs(sum(r.idade_cliente for r in rows) / n - 44) < 83 / n**0.5
    shares = Counter(r.genero_cliente for r in rows)
    assert all(abs(shares[g] / n - p) < 2.5 / n**0.5 for g, p in (("F", 0.48), ("M", 0.48), ("Outro", 0.04)))
