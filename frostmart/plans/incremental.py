"""Bring the marts up to date by computing only the days that changed.

A hash of each day's sales and weather, kept in the warehouse, tells which
days changed since the last refresh: late sales, corrected weather and removed
rows alike. Only these days are computed and written; files of other days stay
as they are. The daily mart is kept in one part per day. The flavour and
customer marts span all days, so their sums are kept per day too, and the
marts are added up from these. The daily mart is added up from the customers'
sums as well, so that sales are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostmart.config import RECENT_TO_CANONICAL
from frostmart.functions.numbers import as_double, exact_mean, money_sum
from frostmart.operators.sets import concat_by_name, dedup_rare_repeats
from frostmart.plans.marts import join_weather, store_days_with_weather
from frostmart.plans.staging import canonical_sales, stage_weather, type_sales
from frostmart.plans.warehouse import MART_CUSTOMERS, MART_DAILY, MART_FLAVOR, STG_SALES, STG_WEATHER
from frostmart.sources.catalog import NO_VALUE, WHOLE, Publication, Warehouse

DAYS = "diario.dias"
FLAVOR_DAYS = "diario.sabor"
CUSTOMER_DAYS = "diario.compras"
CHANGES = "diario.mudancas"

#: Sales for which each day's customers are dealt out to one more task.
SALES_PER_SLICE = 20_000_000

# Stands in for a missing store and sorts after every real one.
_NO_STORE = "\U0010ffff"


def _day(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def _content(df: DataFrame) -> Column:
    """Hash of a group's rows, whatever their order; repeated rows count."""
    return F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).cast("decimal(38,0)")


def day_fingerprints(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """(dia, vendas, clima): hashes of each sales day's sales and weather."""
    sold = sales.groupBy(_day("data_venda").alias("dia")).agg(_content(sales).alias("vendas"))
    weathered = weather.where("data is not null").groupBy(_day("data").alias("dia")).agg(_content(weather).alias("clima"))
    return sold.join(weathered, "dia", "left")


def flavor_days(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Units and exact revenue per day, product, flavour and band."""
    return join_weather(sales, weather.select("cidade", "data", "temp_max_c")).groupBy(
        "data_venda", "produto", "sabor", "faixa_temperatura"
    ).agg(F.sum("unidades_vendidas").alias("unidades"), money_sum(F.col("receita_brl")).alias("receita"))


def flavor_mart(days: DataFrame) -> DataFrame:
    return days.groupBy("produto", "sabor", "faixa_temperatura").agg(
        F.sum("unidades").alias("unidades_vendidas"), as_double(F.sum("receita")).alias("receita_total_brl")
    )


def customer_days(sales: DataFrame, slices: int = 1) -> DataFrame:
    """Purchases, units, exact revenue and least name per day, store, city and customer; a null customer is one too.

    The rows of a day come together in as many tasks as there are `slices`.
    """
    slim = sales.select(
        "data_venda", "loja_id", "cidade", "cliente_id", "nome_cliente", "unidades_vendidas", "receita_brl",
        F.pmod(F.xxhash64("cliente_id"), F.lit(slices)).alias("fatia"),
    )
    return slim.repartition("data_venda", "fatia").groupBy("data_venda", "fatia", "loja_id", "cidade", "cliente_id").agg(
        F.min("nome_cliente").alias("nome"), F.count("*").alias("compras"), F.sum("unidades_vendidas").alias("unidades"),
        money_sum(F.col("receita_brl")).alias("receita"), F.count("receita_brl").alias("com_receita"),
    ).drop("fatia")


def daily_mart(days: DataFrame, weather: DataFrame) -> DataFrame:
    sold = days.groupBy("data_venda", "loja_id", "cidade").agg(
        F.sum("compras").alias("_vendas"), F.count("cliente_id").alias("clientes_distintos"),
        F.sum("unidades").alias("_unidades"), F.sum("receita").alias("_receita"), F.sum("com_receita").alias("_n_receita"),
    )
    return store_days_with_weather(sold, weather)


def customer_mart(days: DataFrame) -> DataFrame:
    stores = days.where("cliente_id is not null").groupBy("cliente_id", F.coalesce("loja_id", F.lit(_NO_STORE)).alias("loja")).agg(
        F.min("nome").alias("nome"), *[F.sum(c).alias(c) for c in ("compras", "receita", "com_receita")]
    )
    return stores.groupBy("cliente_id").agg(
        F.min("nome").alias("nome_cliente"),
        F.nullif(F.min(F.struct(-F.col("compras"), "loja"))["loja"], F.lit(_NO_STORE)).alias("loja_favorita"),
        F.sum("compras").alias("qtd_compras"),
        as_double(F.sum("receita")).alias("receita_total_brl"),
        exact_mean(F.sum("receita"), F.sum("com_receita")).alias("ticket_medio_brl"),
    )


def refresh_from_exports(wh: Warehouse, historico: DataFrame, recentes: DataFrame, weather: DataFrame) -> DataFrame:
    """Stage both sales exports and raw weather, then `refresh_marts`."""
    sources = canonical_sales(historico), canonical_sales(recentes, RECENT_TO_CANONICAL)
    sales = type_sales(concat_by_name([dedup_rare_repeats(source) for source in sources], allow_missing=False))
    with wh.publication() as new:
        staged = new.write(sales, STG_SALES), new.write(stage_weather(weather), STG_WEATHER)
    return refresh_marts(wh, *staged)


def refresh_marts(wh: Warehouse, sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Refresh the three marts from staged sales and weather; reports every day of the daily mart.

    The marts equal those of a full refresh. All change together, or none if
    the job fails. One row per `data_venda`: `situacao` is 'nova' for a day the
    mart didn't have, 'igual' if its rows are the same as before, else
    'alterada'; rows and revenue before and after.
    """
    with wh.publication() as new:
        kept = new.tables.get(wh.qualified(MART_DAILY), {"parts": {}})["parts"]
        # Marts of a full refresh have no parts by day, so all days are computed then.
        known = wh.qualified(CUSTOMER_DAYS) in new.tables and WHOLE not in kept
        old_mart = new.table(MART_DAILY) if wh.qualified(MART_DAILY) in new.tables else None
        old_days = new.table(DAYS) if known else None
        days = new.write(day_fingerprints(sales, weather), DAYS)
        changed = _changed_days(old_days, days) if known else None
        if changed != []:
            touched, its_weather = _only(sales, "data_venda", changed), _only(weather, "data", changed)
            bought = customer_days(touched, 1 + sales.count() // SALES_PER_SLICE)
            customers = new.write(bought, CUSTOMER_DAYS, parts_by="data_venda", replaced=changed)
            _write_days(new, daily_mart(_only(customers, "data_venda", changed), its_weather), MART_DAILY, changed)
            new.write(flavor_mart(_write_days(new, flavor_days(touched, its_weather), FLAVOR_DAYS, changed)), MART_FLAVOR)
            new.write(customer_mart(customers), MART_CUSTOMERS)
        after = new.table(MART_DAILY)
        return new.write(compare_days(after.limit(0) if old_mart is None else old_mart, after), CHANGES)


def _changed_days(before: DataFrame, after: DataFrame) -> list[str]:
    """Days whose hashes differ, or that only one side has: at most one row per calendar day."""
    same = after.join(before, [after[c].eqNullSafe(before[c]) for c in after.columns], "left_anti").select("dia")
    gone = before.join(after, "dia", "left_anti").select("dia")
    return sorted(row.dia for row in same.union(gone).collect())


def _only(df: DataFrame, column: str, days: list[str] | None) -> DataFrame:
    """Rows of these days, as a filter that reaches the scan; all rows if `days` is None."""
    if days is None:
        return df
    dated = F.col(column).isin([F.to_date(F.lit(day)) for day in days if day != NO_VALUE])
    return df.where(dated | F.col(column).isNull() if NO_VALUE in days else dated)


def _write_days(new: Publication, df: DataFrame, name: str, days: list[str] | None) -> DataFrame:
    # Brings a day's rows together, unless they are too many for one task.
    return new.write(df.hint("rebalance", F.col("data_venda")), name, parts_by="data_venda", replaced=days)


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """State of each day of the daily mart `after`, compared with `before`; amounts count in cents."""
    def summary(mart: DataFrame, suffix: str) -> DataFrame:
        cents = {c: F.round(F.col(c) * 100).cast("bigint") for c in ("receita_total_brl", "ticket_medio_brl")}
        plain = mart.withColumns(cents)
        return plain.groupBy("data_venda").agg(
            F.count("*").alias(f"linhas_{suffix}"), (F.sum("receita_total_brl") / 100.0).alias(f"receita_{suffix}_brl"),
            _content(plain).alias(f"conteudo_{suffix}"),
        )

    old = summary(before, "antes").withColumnRenamed("data_venda", "data_antes")
    state = F.when(F.col("linhas_antes").isNull(), "nova").when(F.col("conteudo_antes") == F.col("conteudo_depois"), "igual").otherwise("alterada")
    return summary(after, "depois").join(old, F.col("data_venda").eqNullSafe(F.col("data_antes")), "left").select(
        "data_venda", state.alias("situacao"), F.coalesce("linhas_antes", F.lit(0)).cast("bigint").alias("linhas_antes"), "linhas_depois",
        "receita_antes_brl", "receita_depois_brl",
    )
