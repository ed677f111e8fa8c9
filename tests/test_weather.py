"""Weather ingestion: parsing, quarantine, fallback and the live fetch path.

Response bodies here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from frostmart.sources.catalog import Warehouse

GOOD = {"daily": {"time": ["2026-06-01", "2026-06-02"], "temperature_2m_max": [25.0, None],
                  "temperature_2m_min": [15.0, 16.0], "precipitation_sum": [0.0, 1.5]}}
UNEQUAL = {"daily": {"time": ["2026-06-01", "2026-06-02"], "temperature_2m_max": [25.0],
                     "temperature_2m_min": [15.0, 16.0], "precipitation_sum": [0.0, 1.5]}}


def fake_transport(url, params, timeout):
    # Made-up API answers for the test: one city times out, one answers.
    if params["latitude"] < 0:
        raise TimeoutError("read timeout")
    body = {"daily": {"time": [params["start_date"]], "temperature_2m_max": [30.0],
                      "temperature_2m_min": [20.0], "precipitation_sum": [0.0]}}
    return 200, None, json.dumps(body)


def live_transport(url, params, timeout):
    # Made-up API answers for the test: geocoding finds "A" only; the
    # archive answers every location with one day.
    if "geocode" in url:
        if params["name"] == "A":
            return 200, None, json.dumps({"results": [{"latitude": 1.0, "longitude": 2.0}]})
        return 200, None, json.dumps({"results": []})
    if params["latitude"] == 99.0:
        return None, "read timeout", None
    body = {"daily": {"time": [params["start_date"]], "temperature_2m_max": [30.0],
                      "temperature_2m_min": [20.0], "precipitation_sum": [1.0]}}
    return 200, None, json.dumps(body)


def test_live_refresh_stores_responses_and_falls_back(spark, scratch):
    from frostmart.plans.weather_refresh import refresh_weather_live

    wh = Warehouse(spark, f"{scratch}/wh")
    cities = spark.createDataFrame([("A",), ("B",)], "cidade string")
    fallback = spark.createDataFrame([("A", 0.0, 0.0), ("B", 5.0, 6.0)], "cidade string, latitude double, longitude double")
    args = dict(transport=live_transport, start="2026-06-01", end="2026-06-01", snapshot_path=f"{scratch}/snap",
                geocode_url="https://geocode.invalid/v1/search", archive_url="https://archive.invalid/v1/archive")
    live = refresh_weather_live(wh, cities, fallback, run=1, **args)
    assert live.source == "api"
    assert sorted((r.cidade, r.temp_max_c) for r in wh.table("raw.clima").collect()) == [("A", 30.0), ("B", 30.0)]
    stored = spark.read.parquet(wh.path("raw.respostas_clima"))
    assert sorted((r.cidade, r.latitude) for r in stored.collect()) == [("A", 1.0), ("B", 5.0)]
    # Run 2: B's fallback coordinates make its weather request time out.
    bad_fallback = spark.createDataFrame([("A", 0.0, 0.0), ("B", 99.0, 6.0)], "cidade string, latitude double, longitude double")
    second = refresh_weather_live(wh, cities, bad_fallback, run=2, **args)
    assert second.source == "snapshot"
    assert wh.table("raw.clima").count() == 2
    assert stored.where(F.col("execucao") == 1).count() == 2
