"""Analyses over the staged sales and the marts.

Each function maps staging or mart DataFrames to a result DataFrame. Global
windows appear only over already aggregated rows (stores, bands, customers
after top-k), never over the sales fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostmart.config import (
    HOT_LABEL,
    KNOWN_PAYMENT_METHODS,
    SALES_WINDOW_END,
    SALES_WINDOW_START,
    TEMPERATURE_LABELS,
)
from frostmart.functions.bands import temperature_band
from frostmart.functions.numbers import as_double, exact_mean, line_amount, money, money_sum, money_total_sum
from frostmart.operators.aggregates import group_money_mean, label_totals
from frostmart.operators.ranking import most_frequent_per_group, top_k, top_n_per_group, with_rank, with_sorted_position


# --- over mart_vendas_clima -------------------------------------------------


def revenue_by_city(daily: DataFrame) -> DataFrame:
    """Total revenue per city; NULL city is its own group."""
    return daily.groupBy("cidade").agg(
        as_double(money_total_sum(F.col("receita_total_brl"))).alias("receita_total_brl")
    )


def revenue_vs_temperature(daily: DataFrame) -> DataFrame:
    """One point per mart row: maximum temperature against revenue."""
    return daily.select(
        "data_venda", "loja_id", "cidade", "temp_max_c", "receita_total_brl", "faixa_temperatura"
    )


def avg_revenue_by_band_store(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per store and band, exact and rounded to cents."""
    return daily.groupBy("loja_id", "faixa_temperatura").agg(
        F.count(F.lit(1)).alias("dias"),
        exact_mean(
            money_total_sum(F.col("receita_total_brl")), F.count("receita_total_brl")
        ).alias("receita_media_diaria_brl"),
    )


def revenue_by_band(daily: DataFrame, labels: Sequence[str] = TEMPERATURE_LABELS) -> DataFrame:
    """Total revenue per band, every band listed in cold-to-hot order."""
    return label_totals(
        daily, F.col("faixa_temperatura"), labels, "receita_total_brl", "receita_total_brl"
    ).select("posicao", "faixa_temperatura", "receita_total_brl")


def revenue_by_custom_band(
    daily: DataFrame, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Revenue and store-days per band for caller-defined edges and labels."""
    band = temperature_band(F.col("temp_max_c"), edges, labels)
    out = label_totals(
        daily, band, labels, "receita_total_brl", "receita_total_brl", count_name="dias_loja",
        label_name="faixa",
    )
    return out.select("posicao", "faixa", "receita_total_brl", "dias_loja")


def revenue_city_band_pivot(daily: DataFrame, labels: Sequence[str] = TEMPERATURE_LABELS) -> DataFrame:
    """City by band revenue matrix with bands as columns, cold to hot."""
    from frostmart.operators.aggregates import pivot_sum

    return pivot_sum(daily, "cidade", "faixa_temperatura", labels, "receita_total_brl")


def top_city_on_hot_days(daily: DataFrame, hot_label: str = HOT_LABEL) -> DataFrame:
    """The city with the most revenue in the hot band (days without weather count as hot)."""
    hot = daily.where(F.col("faixa_temperatura") == F.lit(hot_label))
    totals = hot.groupBy("cidade").agg(
        money_total_sum(F.col("receita_total_brl")).alias("_receita")
    )
    best = totals.orderBy(F.col("_receita").desc_nulls_last(), F.col("cidade").asc_nulls_last()).limit(1)
    return best.select("cidade", as_double(F.col("_receita")).alias("receita_total_brl"))


def store_rank_comparison(daily: DataFrame) -> DataFrame:
    """Stores ranked by revenue and by ticket per transaction, side by side.

    Ranks are 1 + the number of stores with a strictly greater value; NULL
    values rank last.
    """
    per_store = daily.groupBy("loja_id").agg(
        money_total_sum(F.col("receita_total_brl")).alias("_receita"),
        F.sum("qtd_transacoes").cast("bigint").alias("transacoes"),
    )
    per_store = per_store.select(
        "loja_id",
        as_double(F.col("_receita")).alias("receita_total_brl"),
        "transacoes",
        F.try_divide(as_double(F.col("_receita")), F.col("transacoes").cast("double")).alias("ticket_brl"),
    )
    return with_rank(with_rank(per_store, "receita_total_brl", "rank_receita"), "ticket_brl", "rank_ticket")


# Temperatures and amounts are scaled to exact integers (four decimals kept),
# so the sums below are exact and do not depend on partitioning.
_EXACT_SCALE = 10_000


def _scaled(c):
    return F.round(c * F.lit(_EXACT_SCALE)).cast("decimal(38,0)")


def temperature_effect_by_store(daily: DataFrame) -> DataFrame:
    """Per store, least-squares slope and Pearson correlation of daily revenue
    on maximum temperature, over the rows where both are known.

    Computed from exact integer sums (n, sum x, sum y, sum x^2, sum y^2,
    sum xy), so results are identical for any partitioning. NULL when fewer
    than two pairs or a needed variance is zero; stores are ranked by slope,
    highest first, NULL last, ties by store id.
    """
    pair = F.col("temp_max_c").isNotNull() & F.col("receita_total_brl").isNotNull()
    x = F.when(pair, _scaled(F.col("temp_max_c")))
    y = F.when(pair, _scaled(F.col("receita_total_brl")))
    sums = daily.groupBy("loja_id").agg(
        F.count_if(pair).alias("pares"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    n = F.col("pares").cast("decimal(38,0)")
    num = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    dx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    dy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    enough = F.col("pares") >= 2
    slope = F.when(enough & (dx > 0), num / dx)
    corr = F.when(enough & (dx > 0) & (dy > 0), num / F.sqrt(dx * dy))
    out = sums.select(
        "loja_id",
        F.col("pares").cast("bigint").alias("pares"),
        slope.alias("inclinacao"),
        corr.alias("correlacao"),
    )
    ranked = with_sorted_position(
        out, [F.col("inclinacao").desc_nulls_last(), F.col("loja_id").asc_nulls_last()]
    )
    return ranked.withColumn("posicao", F.col("posicao").cast("int"))


def hot_day_uplift_by_store(daily: DataFrame, hot_from: float = 28.0, cold_below: float = 20.0) -> DataFrame:
    """Mean revenue of a hot day over that of a cold day, per store.

    Means come from exact integer sums, so they do not depend on
    partitioning.
    """
    known = daily.where(F.col("temp_max_c").isNotNull())
    hot = F.col("temp_max_c") >= hot_from
    cold = F.col("temp_max_c") < cold_below
    revenue = _scaled(F.col("receita_total_brl"))
    sums = known.groupBy("loja_id").agg(
        F.sum(F.when(hot, revenue)).alias("_sh"),
        F.count(F.when(hot, F.col("receita_total_brl"))).alias("_nh"),
        F.sum(F.when(cold, revenue)).alias("_sc"),
        F.count(F.when(cold, F.col("receita_total_brl"))).alias("_nc"),
    )

    def mean(total, count):
        return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count) / F.lit(float(_EXACT_SCALE)))

    out = sums.select("loja_id", mean("_sh", "_nh").alias("media_quente"), mean("_sc", "_nc").alias("media_fria"))
    uplift = F.when(F.col("media_fria") != 0, F.col("media_quente") / F.col("media_fria"))
    return out.select("loja_id", "media_quente", "media_fria", uplift.alias("uplift"))


def sorted_store_days(daily: DataFrame) -> DataFrame:
    """Every mart row with its position by band, then revenue descending."""
    order = [
        F.col("faixa_temperatura").asc_nulls_last(),
        F.col("receita_total_brl").desc_nulls_last(),
        F.col("loja_id").asc_nulls_last(),
        F.col("data_venda").asc_nulls_last(),
        F.col("cidade").asc_nulls_last(),
        F.col("temp_max_c").asc_nulls_last(),
        F.col("temp_min_c").asc_nulls_last(),
        F.col("precipitacao_mm").asc_nulls_last(),
    ]
    ranked = with_sorted_position(daily, order)
    return ranked.select(F.col("posicao").cast("bigint").alias("posicao"), *daily.columns)


def approx_revenue_quantiles_by_band(
    daily: DataFrame, fractions: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of daily store revenue within each band.

    Uses Spark's mergeable quantile summaries; the rank error is at most
    1/accuracy.
    """
    known = daily.where(F.col("receita_total_brl").isNotNull())
    q = known.groupBy("faixa_temperatura").agg(
        F.percentile_approx("receita_total_brl", list(fractions), accuracy).alias("_q")
    )
    names = [f"q{int(round(f * 100))}" for f in fractions]
    return q.select("faixa_temperatura", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# --- over mart_sabor_temperatura --------------------------------------------


def top_flavors_by_band(flavor: DataFrame, n: int = 3) -> DataFrame:
    """The n best-selling product-flavour pairs per band by units."""
    order = [
        F.col("unidades_vendidas").desc_nulls_last(),
        F.col("produto").asc_nulls_last(),
        F.col("sabor").asc_nulls_last(),
    ]
    best = top_n_per_group(flavor, ["faixa_temperatura"], order, n)
    return best.select(
        "faixa_temperatura", F.col("posicao").cast("int"), "produto", "sabor", "unidades_vendidas"
    )


def top_flavor_overall(flavor: DataFrame) -> DataFrame:
    """The best-selling flavour by units across bands and products."""
    totals = flavor.groupBy("sabor").agg(F.sum("unidades_vendidas").cast("bigint").alias("unidades_vendidas"))
    return totals.orderBy(
        F.col("unidades_vendidas").desc_nulls_last(), F.col("sabor").asc_nulls_last()
    ).limit(1)


def product_mix_by_band(flavor: DataFrame, by: str = "produto") -> DataFrame:
    """Each product's (or flavour's) share of units within its band."""
    totals = flavor.groupBy("faixa_temperatura", by).agg(
        F.sum("unidades_vendidas").cast("bigint").alias("unidades_vendidas")
    )
    band_total = F.sum("unidades_vendidas").over(Window.partitionBy("faixa_temperatura"))
    share = F.when(band_total != 0, F.try_divide(F.col("unidades_vendidas").cast("double"), band_total.cast("double")))
    return totals.select("faixa_temperatura", by, "unidades_vendidas", share.alias("participacao"))


# --- over mart_clientes -----------------------------------------------------


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, ties by customer id."""
    order = [F.col("receita_total_brl").desc_nulls_last(), F.col("cliente_id").asc_nulls_last()]
    best = top_k(customers, order, k)
    return best.select(F.col("posicao").cast("int"), *customers.columns)


def high_ticket_customers(customers: DataFrame, threshold: float = 50.0) -> DataFrame:
    """How many customers average above the threshold, and their commonest
    favourite store (ties to the least id)."""
    high = customers.where(F.col("ticket_medio_brl") > F.lit(float(threshold)))
    per_store = high.groupBy("loja_favorita").agg(F.count(F.lit(1)).alias("_n"))
    winner = F.min(
        F.when(
            F.col("loja_favorita").isNotNull(),
            F.struct((-F.col("_n")).alias("neg"), F.col("loja_favorita").alias("loja")),
        )
    )
    agg = per_store.agg(F.sum("_n").alias("_clientes"), winner.alias("_best"))
    return agg.select(
        F.coalesce(F.col("_clientes"), F.lit(0)).cast("bigint").alias("clientes"),
        F.col("_best.loja").alias("loja_mais_comum"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("clientes_na_loja"),
    )




# --- over stg_vendas --------------------------------------------------------


def ticket_by_payment(sales: DataFrame) -> DataFrame:
    """Rows and average ticket per payment method."""
    return group_money_mean(sales, ["forma_pagamento"]).select(
        "forma_pagamento", F.col("transacoes").cast("bigint"), "ticket_medio_brl"
    )


def average_ticket_by_group(sales: DataFrame, keys: Sequence[str] = ("produto",)) -> DataFrame:
    """Average sale value per group, exact and rounded to cents."""
    out = group_money_mean(sales, list(keys))
    return out.select(*keys, "ticket_medio_brl", F.col("transacoes").cast("bigint"))


def store_loyalty(sales: DataFrame) -> DataFrame:
    """Purchases per distinct identified customer in each store."""
    out = sales.groupBy("loja_id").agg(
        F.count(F.lit(1)).alias("compras"), F.countDistinct("cliente_id").alias("clientes")
    )
    return out.select(
        "loja_id",
        F.col("compras").cast("bigint"),
        F.col("clientes").cast("bigint"),
        F.when(F.col("clientes") > 0, F.col("compras") / F.col("clientes")).alias("compras_por_cliente"),
    )


def top_flavor_by_store(sales: DataFrame) -> DataFrame:
    """The flavour with the most units in each store (across products)."""
    totals = sales.groupBy("loja_id", "sabor").agg(
        F.sum("unidades_vendidas").cast("bigint").alias("unidades_vendidas")
    )
    order = [F.col("unidades_vendidas").desc_nulls_last(), F.col("sabor").asc_nulls_last()]
    best = top_n_per_group(totals, ["loja_id"], order, 1)
    return best.select("loja_id", "sabor", "unidades_vendidas")


def ticket_by_customer_store(sales: DataFrame) -> DataFrame:
    """Purchases and average ticket per identified customer and store."""
    identified = sales.where(F.col("cliente_id").isNotNull())
    out = group_money_mean(identified, ["cliente_id", "loja_id"], count_name="compras")
    return out.select("cliente_id", "loja_id", F.col("compras").cast("bigint"), "ticket_medio_brl")


def customer_retention_by_store(sales: DataFrame) -> DataFrame:
    """How many of a store's new customers buy there again in later weeks.

    A customer joins a store's cohort in the week (from Monday) of the first
    purchase there; `taxa` is the part of the cohort that bought
    `semanas_depois` weeks later. Sales without customer, store or date are
    left out.
    """
    weeks = (
        sales.dropna(subset=["loja_id", "cliente_id", "data_venda"])
        .select("loja_id", "cliente_id", F.date_trunc("week", "data_venda").cast("date").alias("_semana"))
        .distinct()
    )
    joined = F.min("_semana").over(Window.partitionBy("loja_id", "cliente_id"))
    counts = (
        weeks.withColumn("semana_inicial", joined)
        .groupBy(
            "loja_id", "semana_inicial",
            (F.date_diff("_semana", "semana_inicial") / 7).cast("int").alias("semanas_depois"),
        )
        .agg(F.count(F.lit(1)).alias("clientes"))
    )
    cohort = F.max(F.when(F.col("semanas_depois") == 0, F.col("clientes"))).over(
        Window.partitionBy("loja_id", "semana_inicial")
    )
    return counts.withColumn("taxa", F.col("clientes") / cohort)


def favorite_store_per_customer(sales: DataFrame) -> DataFrame:
    """Each identified customer's store with the most purchases."""
    identified = sales.where(F.col("cliente_id").isNotNull())
    return most_frequent_per_group(identified, "cliente_id", "loja_id", "loja_favorita", "compras_na_loja")


def row_counts_by_group(sales: DataFrame, keys: Sequence[str] = ("loja_id", "forma_pagamento")) -> DataFrame:
    return sales.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("linhas"))


def distinct_customers_by_store_day(sales: DataFrame) -> DataFrame:
    """Exact distinct identified customers and rows per store and day."""
    return sales.groupBy("data_venda", "loja_id").agg(
        F.countDistinct("cliente_id").cast("bigint").alias("clientes_distintos"),
        F.count(F.lit(1)).cast("bigint").alias("transacoes"),
    )


def units_revenue_by_group(sales: DataFrame) -> DataFrame:
    """Units and exact revenue per product and calendar month of the sale."""
    return sales.groupBy("produto", F.month("data_venda").alias("mes")).agg(
        F.sum("unidades_vendidas").cast("bigint").alias("unidades_vendidas"),
        as_double(money_sum(F.col("receita_brl"))).alias("receita_total_brl"),
    )


def flagged_sales(sales: DataFrame) -> DataFrame:
    """Staged sales flagged as suspicious; rows with NULL units are not listed."""
    return sales.where(F.col("unidades_suspeitas"))


def unknown_payment_sales(
    sales: DataFrame, known: Sequence[str] = KNOWN_PAYMENT_METHODS
) -> DataFrame:
    """Sales whose payment method is NULL or not exactly a known method."""
    col = F.col("forma_pagamento")
    return sales.where(col.isNull() | ~col.isin(list(known)))


def line_revenue_check(sales: DataFrame) -> DataFrame:
    """Sales whose revenue differs from units times price at cent precision."""
    expected = line_amount(F.col("unidades_vendidas"), F.col("preco_unitario"))
    known = (
        F.col("unidades_vendidas").isNotNull()
        & F.col("preco_unitario").isNotNull()
        & F.col("receita_brl").isNotNull()
    )
    return sales.where(known & (money(F.col("receita_brl")) != expected)).withColumn(
        "receita_esperada", as_double(expected)
    )


def calendar_days(start: str = SALES_WINDOW_START, end: str = SALES_WINDOW_END):
    """The inclusive sequence of days of the window as an array column."""
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def store_calendar_grid(
    sales: DataFrame, start: str = SALES_WINDOW_START, end: str = SALES_WINDOW_END
) -> DataFrame:
    """Every distinct store paired with every day of the window.

    Each store row generates its own days, so no join is needed.
    """
    stores = sales.where(F.col("loja_id").isNotNull()).select("loja_id").distinct()
    return stores.select("loja_id", F.explode(calendar_days(start, end)).alias("data"))


def daily_store_revenue_with_zero_days(
    sales: DataFrame, start: str = SALES_WINDOW_START, end: str = SALES_WINDOW_END
) -> DataFrame:
    """Rows and revenue for every store and day of the window, zero where none."""
    grid = store_calendar_grid(sales, start, end)
    daily = (
        sales.where(F.col("loja_id").isNotNull() & F.col("data_venda").isNotNull())
        .groupBy("loja_id", F.col("data_venda").alias("data"))
        .agg(F.count(F.lit(1)).alias("_n"), money_sum(F.col("receita_brl")).alias("_r"))
    )
    joined = grid.join(daily, ["loja_id", "data"], "left")
    return joined.select(
        "loja_id",
        "data",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transacoes"),
        as_double(F.coalesce(F.col("_r"), F.lit(0).cast("decimal(28,4)"))).alias("receita_total_brl"),
    )


def weather_coverage_gaps(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """City-days with staged sales but no weather row (the marts count them as hot)."""
    days = (
        sales.where(F.col("cidade").isNotNull() & F.col("data_venda").isNotNull())
        .groupBy("cidade", "data_venda")
        .agg(F.count(F.lit(1)).alias("linhas"), money_sum(F.col("receita_brl")).alias("_r"))
    )
    keys = weather.select(F.col("cidade"), F.col("data").alias("data_venda")).distinct()
    missing = days.join(keys, ["cidade", "data_venda"], "left_anti")
    return missing.select(
        "cidade", "data_venda", F.col("linhas").cast("bigint"), as_double(F.col("_r")).alias("receita_total_brl")
    )


def customer_name_conflicts(sales: DataFrame) -> DataFrame:
    """Customer ids with two or more distinct names, and the name kept."""
    named = sales.where(F.col("cliente_id").isNotNull() & F.col("nome_cliente").isNotNull())
    out = named.groupBy("cliente_id").agg(
        F.countDistinct("nome_cliente").cast("bigint").alias("nomes"),
        F.min("nome_cliente").alias("nome_escolhido"),
    )
    return out.where(F.col("nomes") >= 2)


def store_city_conflicts(sales: DataFrame) -> DataFrame:
    """Stores whose sales carry two or more city spellings, each with its rows."""
    known = sales.where(F.col("loja_id").isNotNull() & F.col("cidade").isNotNull())
    per_city = known.groupBy("loja_id", "cidade").agg(F.count(F.lit(1)).cast("bigint").alias("linhas"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("loja_id"))
    return per_city.withColumn("_k", spellings).where(F.col("_k") >= 2).drop("_k")


def late_arriving_sales(recent_staged: DataFrame, window_start: str) -> DataFrame:
    """Recent-export sales dated before the export's window, per day."""
    late = recent_staged.where(F.col("data_venda") < F.to_date(F.lit(window_start)))
    return late.groupBy("data_venda").agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.countDistinct("loja_id").cast("bigint").alias("lojas"),
        as_double(money_sum(F.col("receita_brl"))).alias("receita_total_brl"),
    )


def approx_distinct_customers_by_store(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified customers per store."""
    return sales.groupBy("loja_id").agg(
        F.approx_count_distinct("cliente_id", rsd).cast("double").alias("clientes_aprox")
    )
