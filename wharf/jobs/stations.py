"""Station jobs: status files, shortages, and the directory of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs import inputs
from wharf.operators.loading import copy_into
from wharf.operators.tables import Table, create_table
from wharf.plans import stations
from wharf.workspace import run_dir


def _status_table(spark: SparkSession, tables_dir: str, job: str) -> Table:
    """Every status file loaded into a new table; loading them again adds nothing."""
    table = create_table(spark, f"{run_dir(spark, job)}/status", stations.STATUS_SCHEMA)
    copy_into(table, inputs.status_files(spark, tables_dir), stations.parse_status)
    return table


def station_status_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the station status files: one row for each report of a station, at local time."""
    reports = stations.station_reports(_status_table(spark, tables_dir, "station_status_load").read_loaded())
    return reports.select(
        reports["_file_name"].alias("file_path"),
        stations.local_report_time(reports).alias("observed_at"),
        "station_id",
        "bikes_available",
        "docks_available",
        "is_renting",
    )


def station_shortage_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each station stood without bikes or without free docks."""
    status = _status_table(spark, tables_dir, "station_shortage_time").read()
    return stations.shortage_time(stations.station_reports(status))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean record for each station that the trips mention."""
    return stations.station_directory(inputs.trips(spark, tables_dir))


STATION_DIRECTORY_SQL = r"""
WITH seen AS (
    SELECT start_station_id AS id, start_station_name AS name, start_station_latitude AS lat,
           start_station_longitude AS lon, starttime AS seen_at, 1 AS leaves FROM bike_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, stoptime, 0
    FROM bike_trips WHERE end_station_id IS NOT NULL),
tidy AS (SELECT *, nullif(trim(regexp_replace(name, ' +', ' ', 'g'), ' '), '') AS clean FROM seen),
names AS (
    SELECT id, clean, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, encode(clean)) AS place
    FROM tidy WHERE clean IS NOT NULL GROUP BY id, clean),
places AS (
    SELECT id, lat, lon, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lat, lon) AS place
    FROM tidy WHERE lat <> 0 AND lon <> 0 AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY id, lat, lon)
SELECT t.id AS station_id, any_value(n.clean) AS name, any_value(p.lat) AS latitude, any_value(p.lon) AS longitude,
       CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM tidy t LEFT JOIN names n ON n.id = t.id AND n.place = 1 LEFT JOIN places p ON p.id = t.id AND p.place = 1
GROUP BY t.id
"""
