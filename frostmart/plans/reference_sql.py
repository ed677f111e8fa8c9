"""DuckDB reference SQL for the queries whose result SQL can state.

Each query's SQL lives in `sql/<name>.sql` and reads the input tables as
views under their own names. Shared layers (canonical sources) are `sql/*.sql` files too and are prepended as common table
expressions, so every statement is self-contained. These statements are an
independent restatement used to test the Spark jobs; money is summed in
integer cents and means are rounded half away from zero, as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared layers, in dependency order: (name of the CTE, SQL file).
LAYERS: tuple[tuple[str, str], ...] = (
    ("canonical_historico", "canonical_historico"),
    ("canonical_recentes", "canonical_recentes"),
)


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def query_sql(name: str) -> str:
    """A self-contained DuckDB statement for query `name`."""
    layers = ",\n".join(f"{cte} AS (\n{_read(f)}\n)" for cte, f in LAYERS)
    body = _read(name)
    if body[:5].upper() == "WITH ":
        return f"WITH {layers},\n{body[5:]}"
    return f"WITH {layers}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted({p.stem for p in SQL_DIR.glob("*.sql")} - {f for _, f in LAYERS})
