"""The sales preset: canonical layout, source mappings and business constants.

Every operator takes column names and thresholds as arguments; the defaults
used by the warehouse jobs live here so that a single place states them.
"""

from __future__ import annotations

# Canonical sales columns, in export order.
CANONICAL_COLUMNS: tuple[str, ...] = (
    "data_venda",
    "loja_id",
    "cidade",
    "cliente_id",
    "nome_cliente",
    "idade_cliente",
    "genero_cliente",
    "produto",
    "sabor",
    "unidades_vendidas",
    "preco_unitario",
    "receita_brl",
    "forma_pagamento",
)

# Drifted header of the recent export mapped to canonical names, in the
# recent export's own column order.
RECENT_TO_CANONICAL: dict[str, str] = {
    "id_cliente": "cliente_id",
    "nm_cliente": "nome_cliente",
    "dt_venda": "data_venda",
    "id_loja": "loja_id",
    "uf_cidade": "cidade",
    "categoria_produto": "produto",
    "sabor_item": "sabor",
    "qtd_vendida": "unidades_vendidas",
    "vl_unitario": "preco_unitario",
    "vl_total": "receita_brl",
    "tipo_pagamento": "forma_pagamento",
    "idade": "idade_cliente",
    "genero": "genero_cliente",
}

RECENT_COLUMNS: tuple[str, ...] = tuple(RECENT_TO_CANONICAL)

# Cells that the CSV loader treats as missing (the pandas default NA set).
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Temperature bands on the daily maximum: below 20, below 28, everything else.
TEMPERATURE_EDGES: tuple[float, ...] = (20.0, 28.0)
TEMPERATURE_LABELS: tuple[str, ...] = ("< 20C", "20-28C", "> 28C")
HOT_LABEL = "> 28C"

SUSPICIOUS_UNITS_ABOVE = 50
KNOWN_PAYMENT_METHODS: tuple[str, ...] = ("pix", "cartao", "dinheiro")

SALES_WINDOW_START = "2026-06-01"
SALES_WINDOW_END = "2026-09-01"
RECENT_WINDOW_START = "2026-08-28"

# Source names used as the `fonte` column and as raw table names.
HISTORICAL_SOURCE = "vendas_historico"
RECENT_SOURCE = "vendas_recentes"

WEATHER_COLUMNS: tuple[str, ...] = (
    "cidade",
    "data",
    "temp_max_c",
    "temp_min_c",
    "precipitacao_mm",
)

# Namespaces of the warehouse: raw mirrors the sources, the engine's default
# namespace holds staging and marts.
RAW_NAMESPACE = "raw"
MAIN_NAMESPACE = "default"

# Public weather service: coordinates of a city by name, and daily weather of past days.
GEOCODE_URL = "https://geocoding-api.open-meteo.com/v1/search"
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
