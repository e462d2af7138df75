"""Station status: what each station reported, and how long it was empty or full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.documents import get_integer, parse_strict, refusal
from wharf.functions.time import epoch_seconds_to_utc, to_local
from wharf.operators.layout import spread

#: A status file is one row: when it was written, in UTC, and what stations reported.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField(
            "reports",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("station_id", T.LongType()),
                        T.StructField("bikes_available", T.LongType()),
                        T.StructField("docks_available", T.LongType()),
                        T.StructField("is_renting", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)


def _kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def _whole(doc: Column, path: str) -> Column:
    """A number or the text of one; true and false are neither."""
    return F.when(_kind(doc, path) != "BOOLEAN", get_integer(doc, path))


def _epoch_time(doc: Column, path: str) -> Column:
    seconds = F.when(_kind(doc, path) != "BOOLEAN", F.try_variant_get(doc, path, "decimal(38,6)"))
    return epoch_seconds_to_utc(seconds)


def _report(station: Column) -> Column:
    renting = F.when(_kind(station, "$.is_renting") == "BOOLEAN", F.try_variant_get(station, "$.is_renting", "boolean"))
    counts = [_whole(station, f"$.{name}").alias(name) for name in ("station_id", "bikes_available", "docks_available")]
    return F.struct(*counts, renting.alias("is_renting"))


def parse_status(files: DataFrame) -> DataFrame:
    """Whole status files as rows of STATUS_SCHEMA; refuses what is not one strict JSON
    document. A document without an array of stations has no reports."""
    parsed = spread(files).withColumn("_doc", parse_strict(F.col("line")))
    stations = F.try_variant_get("_doc", "$.data.stations", "array<variant>")
    return parsed.select(
        *files.columns,
        _epoch_time(F.col("_doc"), "$.last_updated").alias("reported_at"),
        F.transform(stations, _report).alias("reports"),
        F.when(F.col("_doc").isNull(), refusal(F.col("line"))).alias("_reason"),
    )


def station_reports(status: DataFrame) -> DataFrame:
    """One row for each report in rows of STATUS_SCHEMA; other columns are kept."""
    return status.select(*(c for c in status.columns if c != "reports"), F.inline("reports"))


def local_report_time(reports: DataFrame, zone: str = "America/New_York") -> Column:
    """``reported_at`` on the wall clock of ``zone``."""
    return to_local(reports["reported_at"], "UTC", zone)


def shortage_time(reports: DataFrame) -> DataFrame:
    """Seconds that each station was observed, without bikes, and without free docks,
    and its longest unbroken stretch without bikes.

    A report holds until the station's next one, the last for no time. Of several
    reports at one time, that with the fewest bikes, then the fewest docks, counts;
    an unknown number is no number, so it comes last and ends a stretch.
    """
    known = reports.where("station_id is not null and reported_at is not null")
    fewest = F.struct(F.col("bikes_available").isNull(), "bikes_available", F.col("docks_available").isNull(), "docks_available")
    known = known.groupBy("station_id", "reported_at").agg(F.min(fewest).alias("fewest"))
    order = Window.partitionBy("station_id").orderBy("reported_at")
    until = F.lead("reported_at").over(order)
    empty = F.coalesce(F.col("fewest.bikes_available") == 0, F.lit(False))
    held = known.select(
        "station_id",
        F.coalesce(F.timestamp_diff("SECOND", F.col("reported_at"), until), F.lit(0)).alias("seconds"),
        empty.alias("empty"),
        F.coalesce(F.col("fewest.docks_available") == 0, F.lit(False)).alias("full"),
        # Reports without a shortage number the stretches between them.
        F.sum((~empty).cast("long")).over(order).alias("stretch"),
    )
    stretches = held.groupBy("station_id", "stretch").agg(
        F.sum("seconds").alias("observed"),
        F.sum(F.when(F.col("empty"), F.col("seconds")).otherwise(0)).alias("empty"),
        F.sum(F.when(F.col("full"), F.col("seconds")).otherwise(0)).alias("full"),
    )
    return stretches.groupBy("station_id").agg(
        F.sum("observed").alias("observed_seconds"),
        F.sum("empty").alias("empty_seconds"),
        F.sum("full").alias("full_seconds"),
        F.max("empty").alias("longest_empty_seconds"),
    )


def tidy_name(name: Column) -> Column:
    """``name`` with single spaces only between words; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(name, " +", " ")), F.lit(""))


def station_directory(trips: DataFrame) -> DataFrame:
    """One row for each station that trips start or end at: its most frequent tidy name
    and position, how often trips leave and arrive, and when it was first and last seen.

    Of equally frequent names the first in code-point order counts, of positions the
    smaller latitude, then longitude. Positions with 0 or without a number don't count.
    Sightings are first counted by name and position, which settles busy stations
    before anything is shuffled; those few counts then elect the winners.
    """

    def seen(side: str, at: str) -> DataFrame:
        place = [F.col(f"{side}_station_{part}").alias(part) for part in ("id", "name", "latitude", "longitude")]
        return trips.select(*place, F.col(at).alias("at"), F.lit(side == "start").cast("long").alias("left"))

    usable = F.lit(True)
    for part in ("latitude", "longitude"):
        usable = usable & F.coalesce((F.col(part) != 0) & ~F.isnan(part), F.lit(False))
    ends = seen("end", "stoptime").where("id is not null")
    sightings = seen("start", "starttime").union(ends).select(
        "id", "at", "left", tidy_name(F.col("name")).alias("name"), F.when(usable, F.struct("latitude", "longitude")).alias("place")
    )
    counts = sightings.groupBy("id", "name", "place").agg(
        F.count("*").alias("n"), F.sum("left").alias("left"), F.min("at").alias("first"), F.max("at").alias("last")
    )

    def elected(value: str) -> DataFrame:
        votes = counts.groupBy("id", value).agg(F.sum("n").alias("n")).where(F.col(value).isNotNull())
        return votes.groupBy("id").agg(F.min(F.struct(-F.col("n"), value))[value].alias(value))

    totals = counts.groupBy("id").agg(
        F.sum("left").alias("departures"),
        F.sum(F.col("n") - F.col("left")).alias("arrivals"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return totals.join(elected("name"), "id", "left").join(elected("place"), "id", "left").select(
        F.col("id").alias("station_id"),
        "name",
        "place.latitude",
        "place.longitude",
        "departures",
        "arrivals",
        "first_seen",
        "last_seen",
    )
