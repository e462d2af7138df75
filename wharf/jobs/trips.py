"""Trip jobs: scans, filters, counts and the trip-weather view reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs import inputs
from wharf.jobs import weather as weather_sql
from wharf.jobs.weather import documents
from wharf.operators.tables import create_table
from wharf.plans import trips as tp
from wharf.workspace import run_dir

SUBSET_LOW = "2024-11-28 24:00:00.000"
SUBSET_HIGH = "2024-11-29 24:00:00.000"


def trip_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the trips table."""
    return inputs.trips(spark, tables_dir).select(tp.TRIP_COLUMNS)


def long_trips_over_1200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips longer than 1200 seconds."""
    return tp.long_trips(inputs.trips(spark, tables_dir), 1200)


def long_trips_over_1000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips longer than 1000 seconds."""
    return tp.long_trips(inputs.trips(spark, tables_dir), 1000)


def trip_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows of the trips table."""
    return tp.row_count(inputs.trips(spark, tables_dir))


def trips_one_day_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the trips of one day, bounds written with hour 24, to a new subset table."""
    subset = create_table(spark, f"{run_dir(spark, 'trips_one_day_subset')}/subset_table", tp.TRIP_SCHEMA)
    subset.append(tp.started_between(inputs.trips(spark, tables_dir), SUBSET_LOW, SUBSET_HIGH))
    return subset.read()


def trips_per_start_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per wall-clock starting hour."""
    return tp.trips_per_start_hour(inputs.trips(spark, tables_dir))


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip-weather view over the input tables."""
    return tp.trip_weather_view(inputs.trips(spark, tables_dir), documents(spark, tables_dir))


def trip_weather_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip beside every New York observation in its starting hour (NULL weather when none)."""
    return view(spark, tables_dir)


def trip_duration_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes and row count per rider age over the trip-weather view, largest group first."""
    return tp.duration_by_age(view(spark, tables_dir))


def trip_duration_by_age_and_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes and row count per rider age and weather type."""
    return tp.duration_by_age_and_weather(view(spark, tables_dir))


def trips_by_weather_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip durations under clear sky, light snow and heavy snow, longest first."""
    return tp.trips_by_condition(view(spark, tables_dir))


def weather_condition_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the view's row counts for clear sky, light snow and heavy snow."""
    return tp.condition_counts(view(spark, tables_dir))


def trips_per_weather_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows and mean trip minutes per weather type, most rows first."""
    return tp.rows_per_weather_type(view(spark, tables_dir))


def hourly_trip_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local hour, trips and mean duration beside observation count and mean temperature."""
    return tp.hourly_trip_weather_summary(inputs.trips(spark, tables_dir), documents(spark, tables_dir))


# Reference SQL (DuckDB) for the trip jobs, over the input tables as views.
TRIP_TABLE_SCAN_SQL = "SELECT * FROM bike_trips"
LONG_TRIPS_OVER_1200_SQL = "SELECT * FROM bike_trips WHERE tripduration > 1200"
LONG_TRIPS_OVER_1000_SQL = "SELECT * FROM bike_trips WHERE tripduration > 1000"
TRIP_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM bike_trips"
TRIPS_ONE_DAY_SUBSET_SQL = """
SELECT * FROM bike_trips
WHERE starttime BETWEEN TIMESTAMP '2024-11-29 00:00:00' AND TIMESTAMP '2024-11-30 00:00:00'
"""
TRIPS_PER_START_HOUR_SQL = """
SELECT date_trunc('hour', starttime) AS start_hour, count(*) AS trips, avg(tripduration) AS avg_tripduration
FROM bike_trips GROUP BY 1
"""

VIEW_SQL = weather_sql.FLAT_SQL + """,
view AS (
    SELECT t.*, f.* FROM bike_trips t
    LEFT JOIN (SELECT * FROM flat WHERE city_id = 5128638) f
      ON date_trunc('hour', t.starttime) = date_trunc('hour', f.observation_time))
"""

TRIP_WEATHER_VIEW_SQL = "WITH " + VIEW_SQL + "SELECT * FROM view"

TRIP_DURATION_BY_AGE_SQL = "WITH " + VIEW_SQL + """
SELECT avg(tripduration) / 60 AS avg_trip_duration_mins, 2019 - birth_year AS age, count(*) AS total
FROM view WHERE birth_year IS NOT NULL AND birth_year > 1930
GROUP BY 2 ORDER BY total DESC
"""

TRIP_DURATION_BY_AGE_AND_WEATHER_SQL = "WITH " + VIEW_SQL + """
SELECT 2019 - birth_year AS age, weather, avg(tripduration) / 60 AS avg_trip_duration_mins, count(*) AS total
FROM view WHERE birth_year IS NOT NULL AND birth_year > 1930
GROUP BY 1, 2
"""

TRIPS_BY_WEATHER_DESC_SQL = "WITH " + VIEW_SQL + """
SELECT tripduration, weather_desc FROM view
WHERE weather_desc IN ('sky is clear', 'light snow', 'heavy snow')
ORDER BY weather_desc, tripduration DESC NULLS FIRST
"""

WEATHER_CONDITION_TRIP_COUNTS_SQL = "WITH " + VIEW_SQL + """
SELECT count(*) FILTER (WHERE weather_desc = 'sky is clear') AS clear_sky,
       count(*) FILTER (WHERE weather_desc = 'light snow') AS light_snow,
       count(*) FILTER (WHERE weather_desc = 'heavy snow') AS heavy_snow
FROM view
"""

TRIPS_PER_WEATHER_TYPE_SQL = "WITH " + VIEW_SQL + """
SELECT weather, count(*) AS rows, avg(tripduration) / 60 AS avg_trip_duration_mins
FROM view GROUP BY 1 ORDER BY rows DESC
"""

HOURLY_TRIP_WEATHER_SUMMARY_SQL = "WITH " + weather_sql.FLAT_SQL + """,
trip_side AS (
    SELECT date_trunc('hour', starttime) AS hour, count(*) AS trips, avg(tripduration) AS avg_tripduration
    FROM bike_trips WHERE starttime IS NOT NULL GROUP BY 1),
obs_side AS (
    SELECT date_trunc('hour', observation_time) AS hour, count(*) AS observations, avg(temp_avg) AS avg_temp_c
    FROM flat WHERE city_id = 5128638 AND observation_time IS NOT NULL GROUP BY 1)
SELECT coalesce(t.hour, o.hour) AS hour, coalesce(t.trips, 0) AS trips, t.avg_tripduration,
       coalesce(o.observations, 0) AS observations, o.avg_temp_c
FROM trip_side t FULL OUTER JOIN obs_side o ON t.hour = o.hour
"""
