"""Order-insensitive comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

INPUT_TABLES = (
    "vendas_historico",
    "vendas_recentes",
    "clima_bruto",
    "coordenadas_cidades",
    "respostas_geocodificacao",
    "respostas_clima",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, exact: bool = False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if exact else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def normalized(rows, exact: bool = False) -> list[tuple]:
    return sorted((tuple(_norm(v, exact) for v in r) for r in rows), key=_key)


def _close(a, b, exact: bool = False) -> bool:
    if exact:
        return a == b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5, exact: bool = False) -> list[str]:
    """Human-readable differences; empty when the results match.

    With `exact`, doubles must be identical, not merely close.
    """
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    a, b = normalized(spark_rows, exact), normalized(ref_rows, exact)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for ra, rb in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(x, y, exact) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != reference {rb}")
    return problems
