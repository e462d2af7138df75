"""Changes to the trips table by hand, and a stored view that follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import timestamp_or_null
from wharf.jobs import inputs
from wharf.jobs.weather import documents
from wharf.operators.tables import Table, create_table
from wharf.plans import trips as tp
from wharf.plans import weather as wx
from wharf.workspace import run_dir

INSERTED_COLUMNS = ["bikeid", "start_station_name", "starttime", "tripduration"]
INSERTED_ROWS = [
    (15001, 'Kiln\'s "Slip", Pier 7', "2024-11-30 24:00:00.000", 630.5),
    (15002, None, "2024-11-30 08:15:00.000", 299),
]
VIEW = "trip_weather_vw"
DELETED_AFTER = "2024-11-25 24:00:00.000"


def _trips_table(spark: SparkSession, tables_dir: str, job: str) -> Table:
    table = create_table(spark, f"{run_dir(spark, job)}/trips", tp.TRIP_SCHEMA)
    table.append(inputs.trips(spark, tables_dir).select(tp.TRIP_COLUMNS))
    return table


def trip_insert_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table after two literal rows were inserted into four of its columns."""
    table = _trips_table(spark, tables_dir, "trip_insert_values")
    table.insert_values(INSERTED_COLUMNS, INSERTED_ROWS)
    return table.read()


def store_trip_weather_view(spark: SparkSession, name: str, trips: str, observations: str) -> None:
    """Store the trip-weather join as ``name``, replacing a view of that name.
    It holds no rows: each query reads what ``trips`` and ``observations`` name then."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT * FROM {trips} LEFT JOIN {observations}
        ON to_date(starttime) = to_date(observation_time) AND hour(starttime) = hour(observation_time)""")


def trip_weather_named_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, matches and mean trip minutes of the stored trip-weather view,
    before and after late trips are deleted from the table under it."""
    trips = _trips_table(spark, tables_dir, "trip_weather_named_view")
    trips.name_view(f"{VIEW}_trips")
    wx.flatten_city(documents(spark, tables_dir), wx.FOCUS_CITY_ID).createOrReplaceTempView(f"{VIEW}_observations")
    store_trip_weather_view(spark, VIEW, f"{VIEW}_trips", f"{VIEW}_observations")

    def measured(phase: str) -> DataFrame:
        return spark.table(VIEW).agg(
            F.lit(phase).alias("phase"),
            F.count("*").alias("view_rows"),
            F.count("observation_time").alias("matched_rows"),
            (F.avg("tripduration") / 60).alias("avg_trip_duration_mins"),
        )

    before = measured("before_delete")
    trips.delete_where(F.col("starttime") > timestamp_or_null(F.lit(DELETED_AFTER)))
    trips.name_view(f"{VIEW}_trips")
    return before.union(measured("after_delete"))


# Reference SQL (DuckDB).
TRIP_INSERT_VALUES_SQL = """
SELECT * FROM bike_trips
UNION ALL BY NAME
SELECT * FROM (VALUES (15001, 'Kiln''s "Slip", Pier 7', TIMESTAMP '2024-12-01 00:00:00', 631),
                      (15002, NULL, TIMESTAMP '2024-11-30 08:15:00', 299)) AS v(bikeid, start_station_name, starttime, tripduration)
"""
