"""Riding demand by hour: what weather does to it, and what next week will bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.time import hour_bucket, wall_clock

#: How many trips a station needs at an hour of day before its own record weighs as
#: much as the city's daily pattern.
PRIOR_TRIPS = 50


def hourly_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Trips that start in each wall-clock ``hour``, by ``keys``; hours without any have no row."""
    return trips.groupBy(*keys, hour_bucket(F.col("starttime")).alias("hour")).agg(F.count("*").alias("trips"))


def weather_effect(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Trips in the hours of each ``weather`` against the number that is usual at the
    same weekdays and hours of day.

    ``observations`` has ``observation_time`` and ``weather``. An hour counts once under
    each different weather seen in it. What is usual is the mean over all observed
    hours, those without trips included.
    """
    seen = observations.where("weather is not null and observation_time is not null")
    seen = seen.select(hour_bucket(F.col("observation_time")).alias("hour"), "weather").distinct()
    slot = [F.weekday("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")]
    hours = seen.select("hour").distinct().join(hourly_trips(trips), "hour", "left")
    hours = hours.select("hour", *slot, F.coalesce("trips", F.lit(0)).alias("trips"))
    usual = hours.groupBy("weekday", "hour_of_day").agg(F.avg("trips").alias("usual"))
    expected = hours.join(usual, ["weekday", "hour_of_day"]).select("hour", "trips", "usual")
    effect = seen.join(expected, "hour").groupBy("weather").agg(
        F.count("*").alias("hours"), F.sum("trips").alias("trips"), F.sum("usual").alias("expected_trips")
    )
    return effect.withColumn("demand_ratio", F.try_divide("trips", "expected_trips"))


def forecast_departures(trips: DataFrame, learn_from: dt.date, start: dt.date, days: int = 7) -> DataFrame:
    """Predicted and actual trips from each station for every hour of ``days`` days.

    Only trips before ``start`` are learned from. A station's rate at an hour of day is
    estimated from its trips since ``learn_from`` and, as a prior worth PRIOR_TRIPS
    trips, from its share of the city's trips at that hour, so rarely used stations
    follow the city. The city's rhythm over the week then scales it. Stations seen
    only before ``learn_from`` are predicted to stay unused.
    """
    span, hour = (start - learn_from).days, F.col("hour")
    counts = hourly_trips(trips, "start_station_id")
    known = counts.where(hour < wall_clock(start))
    learned = known.where(hour >= wall_clock(learn_from)).withColumns({"weekday": F.weekday(hour), "hour_of_day": F.hour(hour)})
    week = [(day, sum((learn_from + dt.timedelta(i)).weekday() == day for i in range(span))) for day in range(7)]
    week = trips.sparkSession.createDataFrame(week, "weekday int, n_days int")
    city = learned.groupBy("hour_of_day").agg((F.sum("trips") / span).alias("city_rate"))
    slots = learned.groupBy("weekday", "hour_of_day").agg(F.sum("trips").alias("slot_trips")).join(week, "weekday").join(city, "hour_of_day")
    slots = slots.select("weekday", "hour_of_day", "city_rate", (F.col("slot_trips") / F.col("n_days") / F.col("city_rate")).alias("rhythm"))

    in_span = F.when(hour >= wall_clock(learn_from), F.col("trips")).otherwise(0)
    stations = known.groupBy("start_station_id").agg(F.sum(in_span).alias("station_trips"))
    coming = F.sequence(wall_clock(start), wall_clock(start + dt.timedelta(days)) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = stations.withColumn("hour", F.explode(coming)).withColumns({"weekday": F.weekday(hour), "hour_of_day": F.hour(hour)})
    own = learned.groupBy("start_station_id", "hour_of_day").agg(F.sum("trips").alias("own_trips"))
    grid = grid.join(slots, ["weekday", "hour_of_day"], "left").join(own, ["start_station_id", "hour_of_day"], "left")
    grid = grid.join(counts.withColumnRenamed("trips", "actual_trips"), ["start_station_id", "hour"], "left")

    every = learned.agg(F.sum("trips")).scalar()
    prior = F.col("city_rate") * F.col("station_trips") / every
    rate = (F.coalesce("own_trips", F.lit(0)) + PRIOR_TRIPS) * prior / (span * prior + PRIOR_TRIPS)
    return grid.select(
        "start_station_id",
        "hour",
        F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"),
        F.coalesce(rate * F.col("rhythm"), F.lit(0.0)).alias("predicted_trips"),
    )
