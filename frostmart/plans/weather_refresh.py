"""Live weather refresh: geocode, fetch, store the responses once, load.

Each HTTP request is issued exactly once per run from the executors; the
responses of the run are written to tables partitioned by run before
anything parses them, so later actions never repeat a request. Loading then
follows the snapshot rules of `load_raw_weather`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostmart.plans.warehouse import WeatherLoad, load_raw_weather
from frostmart.sources.catalog import Warehouse
from frostmart.sources.weather_api import (
    Transport,
    fetch_responses,
    geocode_cities,
    geocode_request_params,
    weather_request_params,
)

GEOCODE_RESPONSES = "raw.respostas_geocodificacao"
WEATHER_RESPONSES = "raw.respostas_clima"


def _store_run(wh: Warehouse, responses: DataFrame, table: str, run: int) -> DataFrame:
    """Write one run's responses (replacing that run only) and read them back."""
    spark = responses.sparkSession
    path = wh.path(table)
    (
        responses.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("execucao")
        .parquet(path)
    )
    return spark.read.parquet(path).where(F.col("execucao") == F.lit(run))


def refresh_weather_live(
    wh: Warehouse,
    cities: DataFrame,
    fallback: DataFrame,
    transport: Transport,
    run: int,
    start: str,
    end: str,
    snapshot_path: str,
    geocode_url: str,
    archive_url: str,
    timeout: float = 10.0,
    parallelism: int | None = None,
) -> WeatherLoad:
    """Fetch daily weather for every city and load `raw.clima` for this run.

    `cities` has one row per `cidade`; `fallback` holds fixed coordinates per
    city for failed or empty geocoding answers. Any failed weather request
    makes the run serve the last-good snapshot instead.
    """
    ids = cities.select("cidade").distinct().withColumn(
        "id_requisicao", F.xxhash64(F.lit(run), F.col("cidade"))
    )
    geo = fetch_responses(
        ids, transport, geocode_url, geocode_request_params(), run, timeout, parallelism
    ).drop("latitude", "longitude")
    geo = _store_run(wh, geo, GEOCODE_RESPONSES, run)
    located = geocode_cities(geo, fallback, run).withColumn(
        "id_requisicao", F.xxhash64(F.lit(run), F.lit("clima"), F.col("cidade"))
    )
    weather = fetch_responses(
        located, transport, archive_url, weather_request_params(start, end), run, timeout, parallelism
    )
    stored = _store_run(wh, weather, WEATHER_RESPONSES, run)
    return load_raw_weather(wh, stored, snapshot_path, run)
