"""Demand jobs: the effect of weather on riding, and next week's departures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs import inputs, weather
from wharf.plans import demand

RECORDS_BEGIN = dt.date(2024, 10, 1)
FORECAST_BEGINS = dt.date(2024, 11, 24)


def weather_demand_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each weather type raises or lowers riding in New York."""
    return demand.weather_effect(inputs.trips(spark, tables_dir), weather.weather_flatten(spark, tables_dir))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departures of every station for each hour of the last week of November,
    learned from the weeks before, beside what happened."""
    return demand.forecast_departures(inputs.trips(spark, tables_dir), RECORDS_BEGIN, FORECAST_BEGINS)


WEATHER_DEMAND_EFFECT_SQL = "WITH " + weather.FLAT_SQL + """
, seen AS (
    SELECT DISTINCT date_trunc('hour', observation_time) AS hour, weather FROM flat
    WHERE city_id = 5128638 AND weather IS NOT NULL AND observation_time IS NOT NULL),
ridden AS (SELECT date_trunc('hour', starttime) AS hour, count(*) AS n FROM bike_trips GROUP BY 1),
hours AS (
    SELECT h.hour, coalesce(n, 0) AS n, avg(coalesce(n, 0)) OVER (PARTITION BY dayofweek(h.hour), hour(h.hour)) AS usual
    FROM (SELECT DISTINCT hour FROM seen) h LEFT JOIN ridden r ON r.hour = h.hour)
SELECT weather, count(*) AS hours, CAST(sum(n) AS BIGINT) AS trips, sum(usual) AS expected_trips,
       sum(n) / nullif(sum(usual), 0) AS demand_ratio
FROM seen JOIN hours ON hours.hour = seen.hour GROUP BY weather
"""
