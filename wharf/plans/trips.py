"""Bike-trip queries: the trips table, the trip-weather view and its reports.

The trip-weather view pairs every trip with each observation of one city in
the trip's starting wall-clock hour (a left join on hour buckets), so a trip
in an hour with two observations appears twice and a trip in an hour with
none appears once with NULL weather. Reports built on the view count view
rows, as the view defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.text import timestamp_or_null
from wharf.functions.time import hour_bucket
from wharf.operators.enrich import bucket_join
from wharf.plans import weather as wx

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.LongType()),
    ]
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()

AGE_SCHEMA = T.StructType([T.StructField("tripduration", T.LongType()), T.StructField("age", T.LongType())])

AGE_REFERENCE_YEAR = 2019  # ages are counted from this fixed year
MIN_BIRTH_YEAR_EXCLUSIVE = 1930
CONDITIONS = {"clear_sky": "sky is clear", "light_snow": "light snow", "heavy_snow": "heavy snow"}


def long_trips(trips: DataFrame, min_seconds: int) -> DataFrame:
    """Trips with tripduration greater than ``min_seconds`` (NULL never qualifies)."""
    return trips.where(F.col("tripduration") > F.lit(min_seconds))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def started_between(trips: DataFrame, low_text: str, high_text: str) -> DataFrame:
    """Trips whose starttime lies between two bounds written as text, both
    included; an hour of 24 in a bound means midnight of the next day. An
    unreadable bound leaves no trips."""
    low, high = timestamp_or_null(F.lit(low_text)), timestamp_or_null(F.lit(high_text))
    return trips.where(F.col("starttime").between(low, high))


def duration_and_age(trips: DataFrame, reference_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """tripduration and age (reference year minus birth year) of trips with a birth year."""
    return trips.where(F.col("birth_year").isNotNull()).select(
        F.col("tripduration").alias("tripduration"),
        (F.lit(reference_year) - F.col("birth_year")).alias("age"),
    )


def trip_weather_view(
    trips: DataFrame, weather: DataFrame, city_id: int = wx.FOCUS_CITY_ID
) -> DataFrame:
    """Trips left-joined to one city's flattened observations by starting hour."""
    observations = wx.flatten_city(weather, city_id)
    return bucket_join(trips.select(TRIP_COLUMNS), observations, "starttime", "observation_time", "hour", "left")


def _age_rows(view: DataFrame, reference_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    return view.where(
        F.col("birth_year").isNotNull() & (F.col("birth_year") > F.lit(MIN_BIRTH_YEAR_EXCLUSIVE))
    ).withColumn("age", F.lit(reference_year) - F.col("birth_year"))


def duration_by_age(view: DataFrame) -> DataFrame:
    """Mean trip minutes and row count per age, largest group first."""
    return (
        _age_rows(view)
        .groupBy("age")
        .agg(
            (F.avg("tripduration") / F.lit(60)).alias("avg_trip_duration_mins"),
            F.count(F.lit(1)).alias("total"),
        )
        .select("avg_trip_duration_mins", "age", "total")
        .orderBy(F.col("total").desc())
    )


def duration_by_age_and_weather(view: DataFrame) -> DataFrame:
    """Mean trip minutes and row count per age and weather type."""
    return (
        _age_rows(view)
        .groupBy("age", "weather")
        .agg(
            (F.avg("tripduration") / F.lit(60)).alias("avg_trip_duration_mins"),
            F.count(F.lit(1)).alias("total"),
        )
        .select("age", "weather", "avg_trip_duration_mins", "total")
    )


def trips_by_condition(view: DataFrame, descriptions: list[str] | None = None) -> DataFrame:
    """Trip durations under the given weather descriptions, longest first
    within each description (NULL durations first)."""
    descriptions = descriptions or list(CONDITIONS.values())
    return (
        view.where(F.col("weather_desc").isin(descriptions))
        .select("tripduration", "weather_desc")
        .orderBy("weather_desc", F.col("tripduration").desc_nulls_first())
    )


def condition_counts(view: DataFrame, conditions: dict[str, str] | None = None) -> DataFrame:
    """One row with the view's row count per weather description, side by side."""
    conditions = conditions or CONDITIONS
    return view.agg(
        *[F.count_if(F.col("weather_desc") == F.lit(desc)).alias(name) for name, desc in conditions.items()]
    )


def rows_per_weather_type(view: DataFrame) -> DataFrame:
    """View rows and mean trip minutes per weather type, most rows first."""
    return (
        view.groupBy("weather")
        .agg(F.count(F.lit(1)).alias("rows"), (F.avg("tripduration") / F.lit(60)).alias("avg_trip_duration_mins"))
        .orderBy(F.col("rows").desc())
    )


def trips_per_start_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per wall-clock starting hour."""
    return trips.groupBy(hour_bucket(F.col("starttime")).alias("start_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_tripduration")
    )


def hourly_trip_weather_summary(trips: DataFrame, weather: DataFrame, city_id: int = wx.FOCUS_CITY_ID) -> DataFrame:
    """Per local hour: trips and mean duration beside one city's observation
    count and mean Celsius temperature. Both sides are aggregated to one row
    per hour before they meet, so trips are not multiplied by observations."""
    trip_side = (
        trips.where(F.col("starttime").isNotNull())
        .groupBy(hour_bucket(F.col("starttime")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_tripduration")
        )
    )
    obs_side = (
        wx.flatten_city(weather, city_id)
        .where(F.col("observation_time").isNotNull())
        .groupBy(hour_bucket(F.col("observation_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("temp_avg").alias("avg_temp_c"))
    )
    joined = trip_side.join(obs_side, "hour", "full_outer")
    return joined.select(
        "hour",
        F.coalesce(F.col("trips"), F.lit(0)).alias("trips"),
        "avg_tripduration",
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
        "avg_temp_c",
    )
