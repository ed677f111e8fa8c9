"""Jobs over the stored geocoding and weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostmart.jobs.common import job_output, job_warehouse, write_table
from frostmart.plans import city_weather
from frostmart.plans.staging import stage_weather
from frostmart.plans.warehouse import load_raw_weather
from frostmart.sources.inputs import InputFolder
from frostmart.session import new_run_folder
from frostmart.sources.snapshot import read_snapshot, write_snapshot
from frostmart.sources.weather_api import (
    geocode_cities,
    live_weather_rows,
    parse_weather_responses,
    weather_run_decisions,
)


def geocode_cities_job(spark: SparkSession, folder: str, run: int = 3) -> DataFrame:
    """Coordinates per city of one geocoding run, with fallback coordinates."""
    inputs = InputFolder(spark, folder)
    return geocode_cities(inputs.respostas_geocodificacao(), inputs.coordenadas_cidades(), run)


WEATHER_QUARANTINE = "quarentena_clima"


def weather_fetch_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every good stored weather response as one row per city and day.

    The rejected responses, with their reason, replace the
    `quarentena_clima` table.
    """
    from frostmart.sources.weather_api import weather_quarantine

    responses = InputFolder(spark, folder).respostas_clima()
    write_table(spark, weather_quarantine(responses), WEATHER_QUARANTINE)
    return parse_weather_responses(responses)


def weather_source_with_fallback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: live weather, the snapshot, or an error, and rows served."""
    inputs = InputFolder(spark, folder)
    return weather_run_decisions(inputs.respostas_clima(), inputs.clima_bruto())


def weather_snapshot_write_job(spark: SparkSession, folder: str, run: int = 1) -> DataFrame:
    """Replace the snapshot with a fully successful run's rows (twice) and read it back."""
    rows = live_weather_rows(InputFolder(spark, folder).respostas_clima(), run)
    path = job_output(spark, "weather_snapshot_written")
    write_snapshot(rows, path)
    write_snapshot(rows, path)
    return read_snapshot(spark, path)


def load_raw_weather_job(spark: SparkSession, folder: str, run: int = 1) -> DataFrame:
    """Load `raw.clima` from one stored fetch run, or the weather last loaded (`clima_bruto`)
    if any request of the run failed."""
    wh = job_warehouse(spark)
    inputs = InputFolder(spark, folder)
    snapshot = new_run_folder(spark, "weather-snapshot")
    write_snapshot(inputs.clima_bruto(), snapshot)
    loaded = load_raw_weather(wh, inputs.respostas_clima(), snapshot, run)
    return wh.table(loaded.table)


def weather_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weather responses that cannot be used, with the reason."""
    from frostmart.sources.weather_api import weather_quarantine

    return weather_quarantine(InputFolder(spark, folder).respostas_clima())


def complete_city_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weather of every city on every day of the sales window, from live responses and the loaded weather."""
    inputs = InputFolder(spark, folder)
    return city_weather.complete_city_weather(
        inputs.coordenadas_cidades(), inputs.respostas_clima(), stage_weather(inputs.clima_bruto())
    )
