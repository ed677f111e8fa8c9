"""Daily store revenue forecast from weather, store and weekday.

Training rows are store-days (already aggregated), so the model is small and
fits with Spark ML. A linear model on store and weekday indicators plus the
day's temperatures and rain is compared, on the last two training weeks, with
predicting each store's mean; the better of the two is refit on all training
days and used for the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostmart.plans.estimates import daily_store_revenue
from frostmart.session import checkpointed

WEATHER_FEATURES = ("temp_max_c", "temp_min_c", "precipitacao_mm")


def store_day_features(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Store-day revenue with the weather of the store's usual city and the weekday.

    Repeated or conflicting weather rows of a city-day are averaged; missing
    weather is filled with the city's mean.
    """
    daily = daily_store_revenue(sales)
    home = (
        sales.where(F.col("loja_id").isNotNull() & F.col("cidade").isNotNull())
        .groupBy("loja_id")
        .agg(F.mode("cidade", True).alias("cidade"))
    )
    city_day = weather.groupBy(F.col("cidade").alias("_w_cidade"), F.col("data").alias("_w_data")).agg(
        *[F.avg(c).alias(c) for c in WEATHER_FEATURES]
    )
    city_mean = weather.groupBy(F.col("cidade").alias("_m_cidade")).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in WEATHER_FEATURES]
    )
    joined = (
        daily.join(home, "loja_id", "left")
        .join(
            city_day,
            (F.col("cidade") == F.col("_w_cidade")) & (F.col("data_venda") == F.col("_w_data")),
            "left",
        )
        .join(city_mean, F.col("cidade") == F.col("_m_cidade"), "left")
    )
    filled = [
        F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in WEATHER_FEATURES
    ]
    return joined.select(
        "loja_id",
        "data_venda",
        "receita_total_brl",
        F.dayofweek("data_venda").cast("string").alias("dia_semana"),
        *filled,
    )


def _linear_model():
    stages = [
        StringIndexer(inputCol="loja_id", outputCol="_loja_idx", handleInvalid="keep"),
        StringIndexer(inputCol="dia_semana", outputCol="_dow_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_loja_idx", "_dow_idx"], outputCols=["_loja_oh", "_dow_oh"]),
        VectorAssembler(inputCols=["_loja_oh", "_dow_oh", *WEATHER_FEATURES], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="receita_total_brl", regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def _store_mean(train: DataFrame, target: DataFrame) -> DataFrame:
    means = train.groupBy("loja_id").agg(F.avg("receita_total_brl").alias("prediction"))
    return target.join(means, "loja_id", "inner")


def _mae(pred: DataFrame) -> float:
    row = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("receita_total_brl"))).alias("mae")).first()
    return float("inf") if row["mae"] is None else float(row["mae"])


def revenue_forecast(
    sales: DataFrame, weather: DataFrame, cutoff: str = "2026-08-01", validation_days: int = 14
) -> DataFrame:
    """Forecast revenue of every store-day from `cutoff` on whose store has training days.

    Days without a known revenue are forecast too, but not learned from.
    """
    feats = checkpointed(store_day_features(sales, weather))
    cut = F.to_date(F.lit(cutoff))
    train = feats.where((F.col("data_venda") < cut) & F.col("receita_total_brl").isNotNull())
    test = feats.where(F.col("data_venda") >= cut)
    test = test.join(train.select("loja_id").distinct(), "loja_id", "left_semi")

    val_start = (dt.date.fromisoformat(cutoff) - dt.timedelta(days=validation_days)).isoformat()
    fit_part = train.where(F.col("data_venda") < F.to_date(F.lit(val_start)))
    val_part = train.where(F.col("data_venda") >= F.to_date(F.lit(val_start)))
    use_model = False
    if fit_part.limit(1).count() and val_part.limit(1).count():
        model = _linear_model().fit(fit_part)
        use_model = _mae(model.transform(val_part)) <= _mae(_store_mean(fit_part, val_part))
    if use_model:
        predicted = _linear_model().fit(train).transform(test)
    else:
        predicted = _store_mean(train, test)
    return predicted.select(
        "loja_id",
        "data_venda",
        F.greatest(F.col("prediction"), F.lit(0.0)).cast("double").alias("receita_prevista_brl"),
    )
