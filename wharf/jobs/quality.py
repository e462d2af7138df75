"""Data-quality and station reports over the trips table.

The trips table is dirty by nature: exact repeated rows, missing and
negative durations, implausible birth years, missing end stations, spelling
variants. These jobs measure that, and report trips per start station and
day and per station pair and day, group-bys over a skewed key (one station
holds a large share of all trips) that Spark combines map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs import inputs
from wharf.plans.trips import TRIP_COLUMNS

EARLIEST_PLAUSIBLE_BIRTH_YEAR = 1906
ONE_DAY_SECONDS = 86400
USER_TYPES = ("Subscriber", "Customer")


def station_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per start station and wall-clock start day."""
    trips = inputs.trips(spark, tables_dir)
    return trips.groupBy("start_station_id", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_tripduration")
    )


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per start station, end station and wall-clock
    start day: the daily origin-destination matrix (trips without an end
    station form their own pair)."""
    trips = inputs.trips(spark, tables_dir)
    return trips.groupBy("start_station_id", "end_station_id", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_tripduration")
    )


def station_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and wall-clock day: trips leaving (by start day), trips
    arriving (by stop day) and the net change, arrivals minus departures.

    Departures and arrivals are stacked into one column of station events
    and aggregated once, so each map task pre-aggregates both before the
    shuffle. Trips without an end station count only as departures.
    """
    trips = inputs.trips(spark, tables_dir)
    leaving = trips.select(
        F.col("start_station_id").alias("station_id"),
        F.to_date("starttime").alias("day"),
        F.lit(1).alias("departed"),
        F.lit(0).alias("arrived"),
    )
    arriving = trips.where(F.col("end_station_id").isNotNull()).select(
        F.col("end_station_id").alias("station_id"),
        F.to_date("stoptime").alias("day"),
        F.lit(0).alias("departed"),
        F.lit(1).alias("arrived"),
    )
    return (
        leaving.unionByName(arriving)
        .groupBy("station_id", "day")
        .agg(F.sum("departed").alias("departures"), F.sum("arrived").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def repeated_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (over ``columns``) that occur more than once, with ``copies``."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def trip_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct trip row that occurs more than once, with its number of copies."""
    return repeated_rows(inputs.trips(spark, tables_dir), TRIP_COLUMNS)


def _untidy(name) -> F.Column:
    return (name != F.trim(name)) | name.contains("  ")


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting the trips table's dirty values, in a single scan."""
    trips = inputs.trips(spark, tables_dir)
    c = F.col
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(c("tripduration").isNull()).alias("null_duration"),
        F.count_if(c("tripduration") < 0).alias("negative_duration"),
        F.count_if(c("tripduration") > ONE_DAY_SECONDS).alias("over_one_day"),
        F.count_if(c("stoptime") < c("starttime")).alias("stop_before_start"),
        F.count_if(c("birth_year") < EARLIEST_PLAUSIBLE_BIRTH_YEAR).alias("implausible_birth_year"),
        F.count_if(c("birth_year").isNull()).alias("null_birth_year"),
        F.count_if(c("end_station_id").isNull()).alias("null_end_station"),
        F.count_if((c("start_station_latitude") == 0) | (c("start_station_longitude") == 0)).alias(
            "zero_start_coordinates"
        ),
        F.count_if(c("usertype").isNotNull() & ~c("usertype").isin(*USER_TYPES)).alias("nonstandard_usertype"),
        F.count_if(_untidy(c("start_station_name")) | _untidy(c("end_station_name"))).alias("untidy_station_name"),
    )


# Reference SQL (DuckDB).
STATION_DAILY_TRIPS_SQL = """
SELECT start_station_id, CAST(starttime AS DATE) AS day, count(*) AS trips, avg(tripduration) AS avg_tripduration
FROM bike_trips GROUP BY 1, 2
"""

STATION_PAIR_FLOWS_SQL = """
SELECT start_station_id, end_station_id, CAST(starttime AS DATE) AS day, count(*) AS trips,
       avg(tripduration) AS avg_tripduration
FROM bike_trips GROUP BY 1, 2, 3
"""

STATION_DAILY_BALANCE_SQL = """
WITH events AS (
    SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS departed, 0 AS arrived FROM bike_trips
    UNION ALL
    SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM bike_trips WHERE end_station_id IS NOT NULL)
SELECT station_id, day, CAST(sum(departed) AS BIGINT) AS departures, CAST(sum(arrived) AS BIGINT) AS arrivals,
       CAST(sum(arrived) - sum(departed) AS BIGINT) AS net
FROM events GROUP BY 1, 2
"""

TRIP_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}, count(*) AS copies FROM bike_trips GROUP BY ALL HAVING count(*) > 1
"""

TRIP_QUALITY_REPORT_SQL = """
SELECT count(*) AS trips,
       count(*) FILTER (WHERE tripduration IS NULL) AS null_duration,
       count(*) FILTER (WHERE tripduration < 0) AS negative_duration,
       count(*) FILTER (WHERE tripduration > 86400) AS over_one_day,
       count(*) FILTER (WHERE stoptime < starttime) AS stop_before_start,
       count(*) FILTER (WHERE birth_year < 1906) AS implausible_birth_year,
       count(*) FILTER (WHERE birth_year IS NULL) AS null_birth_year,
       count(*) FILTER (WHERE end_station_id IS NULL) AS null_end_station,
       count(*) FILTER (WHERE start_station_latitude = 0 OR start_station_longitude = 0) AS zero_start_coordinates,
       count(*) FILTER (WHERE usertype IS NOT NULL AND usertype NOT IN ('Subscriber', 'Customer')) AS nonstandard_usertype,
       count(*) FILTER (WHERE start_station_name <> trim(start_station_name) OR contains(start_station_name, '  ')
                           OR end_station_name <> trim(end_station_name) OR contains(end_station_name, '  '))
           AS untidy_station_name
FROM bike_trips
"""
