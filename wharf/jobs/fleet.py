"""Who rides, where bikes are moved without a trip, and how many are out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.time import hour_bucket
from wharf.jobs import inputs
from wharf.plans.trips import AGE_REFERENCE_YEAR, MIN_BIRTH_YEAR_EXCLUSIVE, TRIP_COLUMNS


def rider_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean minutes and share of subscribers per start station and ten-year
    age band. Partial sums are made before the shuffle, so a hot station is no burden."""
    trips = inputs.trips(spark, tables_dir).where(F.col("birth_year") > MIN_BIRTH_YEAR_EXCLUSIVE)
    band = (F.floor((F.lit(AGE_REFERENCE_YEAR) - F.col("birth_year")) / 10) * 10).cast("long")
    subscriber = F.lower(F.trim("usertype")) == "subscriber"
    return trips.groupBy("start_station_id", band.alias("age_band")).agg(
        F.count("*").alias("trips"),
        (F.avg("tripduration") / 60).alias("avg_trip_duration_mins"),
        F.avg(subscriber.cast("int")).alias("subscriber_share"),
    )


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a bike's next trip begins at another station than its last one
    ended at. Repeated trips count once; a trip without an end station hides its move."""
    key = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    trips = inputs.trips(spark, tables_dir).select("bikeid", *key).distinct()
    order = Window.partitionBy("bikeid").orderBy(*(F.col(c).asc_nulls_last() for c in key))
    moves = trips.select(
        "bikeid",
        F.col("end_station_id").alias("from_station_id"),
        F.lead("start_station_id").over(order).alias("to_station_id"),
        F.col("stoptime").alias("left_at"),
        F.lead("starttime").over(order).alias("found_at"),
        F.lead(F.lit(True)).over(order).alias("followed"),
    )
    moved = F.col("followed") & F.col("from_station_id").isNotNull() & ~F.col("from_station_id").eqNullSafe(F.col("to_station_id"))
    return moves.where(moved).drop("followed")


def fleet_in_use_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour with a start: trips begun, under way at its first instant, and at its peak.

    Starts and stops are summed per instant, then counted up inside each hour.
    Only one row per hour goes through the running total over all hours.
    """
    trips = inputs.trips(spark, tables_dir).select(TRIP_COLUMNS).where("stoptime > starttime").distinct()
    change = F.inline(F.expr("array(struct(starttime as at, 1L as change, 1L as started), struct(stoptime as at, -1L as change, 0L as started))"))
    instants = trips.select(change).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    instants = instants.withColumn("hour", hour_bucket(F.col("at")))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = instants.withColumn("running", running).groupBy("hour").agg(
        F.sum("started").alias("trips_started"),
        F.sum("change").alias("net"),
        F.coalesce(F.sum(F.when(F.col("at") == F.col("hour"), F.col("change"))), F.lit(0)).alias("first"),
        F.max("running").alias("highest"),
    )
    before = F.coalesce(F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hours.withColumn("before", before).where("trips_started > 0").select(
        "hour",
        "trips_started",
        (F.col("before") + F.col("first")).alias("in_use_at_start"),
        (F.col("before") + F.greatest("first", "highest")).alias("peak_in_use"),
    )


# Reference SQL (DuckDB).
RIDER_AGE_PROFILE_SQL = """
SELECT start_station_id, CAST(floor((2019 - birth_year) / 10.0) * 10 AS BIGINT) AS age_band, count(*) AS trips,
       avg(tripduration) / 60 AS avg_trip_duration_mins,
       count(*) FILTER (lower(trim(usertype, ' ')) = 'subscriber') / nullif(count(usertype), 0) AS subscriber_share
FROM bike_trips WHERE birth_year > 1930 GROUP BY 1, 2
"""

BIKE_RELOCATIONS_SQL = """
WITH trips AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM bike_trips),
placed AS (SELECT *, row_number() OVER (PARTITION BY bikeid ORDER BY starttime NULLS LAST, stoptime NULLS LAST,
                                        start_station_id NULLS LAST, end_station_id NULLS LAST) AS place FROM trips)
SELECT a.bikeid, a.end_station_id AS from_station_id, b.start_station_id AS to_station_id, a.stoptime AS left_at, b.starttime AS found_at
FROM placed a JOIN placed b ON a.bikeid IS NOT DISTINCT FROM b.bikeid AND b.place = a.place + 1
WHERE a.end_station_id IS NOT NULL AND a.end_station_id IS DISTINCT FROM b.start_station_id
"""

FLEET_IN_USE_HOURLY_SQL = """
WITH trips AS (SELECT DISTINCT * FROM bike_trips WHERE stoptime > starttime),
hours AS (SELECT date_trunc('hour', starttime) AS hour, count(*) AS trips_started FROM trips GROUP BY 1),
instants AS (SELECT date_trunc('hour', starttime) AS hour, starttime AS instant FROM trips UNION SELECT hour, hour FROM hours),
counted AS (SELECT i.hour, i.instant, count(t.starttime) AS n FROM instants i
            LEFT JOIN trips t ON t.starttime <= i.instant AND t.stoptime > i.instant GROUP BY 1, 2)
SELECT hour, any_value(trips_started) AS trips_started, max(n) FILTER (WHERE instant = hour) AS in_use_at_start, max(n) AS peak_in_use
FROM counted JOIN hours USING (hour) GROUP BY 1
"""
