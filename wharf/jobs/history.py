"""Trips table history jobs: delete with recovery, time-travel reads,
clone, restore, drop and undrop, and retention.

Every job plays the same timeline on a new database: at 2024-12-01 00:00
the trips table is created from every row of the loaded trips (repeats
kept); at 00:10 the rows starting after '2024-11-25 24:00:00.000' (that is,
after 2024-11-26 00:00) are deleted. Jobs then read or change the table at
later clock times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import timestamp_or_null
from wharf.jobs import inputs
from wharf.operators.history import Database, HistoryTable
from wharf.operators.retention import DatedHistory
from wharf.plans.trips import TRIP_COLUMNS
from wharf.workspace import run_dir

CREATED_AT = dt.datetime(2024, 12, 1, 0, 0, 0)
DELETED_AT = dt.datetime(2024, 12, 1, 0, 10, 0)
CUTOFF_TEXT = "2024-11-25 24:00:00.000"
RETENTION_DAYS = 30
PURGE_CLOCK = dt.datetime(2025, 1, 5, 0, 0, 0)


def _minutes(m: int) -> dt.datetime:
    return CREATED_AT + dt.timedelta(minutes=m)


def trips_with_delete(
    spark: SparkSession, tables_dir: str, job: str, db: Database | None = None, name: str = "trips"
) -> tuple[Database, HistoryTable, str]:
    """A database whose trips table has been created (op1) and cut (op2);
    returns the database, the table and op2's id."""
    db = db or Database(spark, f"{run_dir(spark, job)}/bikeshare")
    trips = db.create_table(name, inputs.trips(spark, tables_dir).select(TRIP_COLUMNS), CREATED_AT)
    cutoff = timestamp_or_null(F.lit(CUTOFF_TEXT))
    op2 = trips.delete(F.col("starttime") > cutoff, DELETED_AT)
    return db, trips, op2


def dated_trips_with_delete(spark: SparkSession, tables_dir: str) -> DatedHistory:
    """The same timeline in a table that keeps its history by day."""
    trips = DatedHistory(inputs.trips(spark, tables_dir).select(TRIP_COLUMNS), CREATED_AT)
    trips.delete(F.col("starttime") > timestamp_or_null(F.lit(CUTOFF_TEXT)), DELETED_AT)
    return trips


def trip_delete_after_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table's current rows after the cutoff delete."""
    _, trips, _ = trips_with_delete(spark, tables_dir, "trip_delete_after_cutoff")
    return trips.current()


def trip_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the cutoff delete removed, recovered from the table's history."""
    _, trips, op2 = trips_with_delete(spark, tables_dir, "trip_deleted_rows")
    return trips.removed_by(op2)


def trip_count_before_after_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count three minutes before the clock (00:11) beside the count now."""
    _, trips, _ = trips_with_delete(spark, tables_dir, "trip_count_before_after_delete")
    clock = _minutes(11)
    return trips.count_at_and_now(clock - dt.timedelta(seconds=180), clock, ("before_delete", "after_delete"))


def trip_read_at_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table as it was 180 seconds before a clock of 00:11 (before the delete)."""
    _, trips, _ = trips_with_delete(spark, tables_dir, "trip_read_at_offset")
    return trips.at_offset(-180, clock=_minutes(11))


def trip_read_after_delete_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table as it was 60 seconds before a clock of 00:12 (after the delete)."""
    _, trips, _ = trips_with_delete(spark, tables_dir, "trip_read_after_delete_offset")
    return trips.at_offset(-60, clock=_minutes(12))


def trip_read_before_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table just before the cutoff delete, named by its operation id."""
    _, trips, op2 = trips_with_delete(spark, tables_dir, "trip_read_before_statement")
    return trips.before(op2, clock=_minutes(11))


def trip_clone_before_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new, independent table cloned from the trips table's state before the delete."""
    db, _, op2 = trips_with_delete(spark, tables_dir, "trip_clone_before_delete")
    return db.clone("trips", "restored_trips", _minutes(15), before_op=op2).current()


def trip_restore_by_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table after its pre-delete state is cloned, swapped in by name and the old table dropped."""
    db, _, op2 = trips_with_delete(spark, tables_dir, "trip_restore_by_swap")
    return db.restore_by_swap("trips", op2, _minutes(20), scratch_name="restored_trips").current()


def trip_restore_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table after restoring it twice to its state before the delete."""
    _, trips, op2 = trips_with_delete(spark, tables_dir, "trip_restore_twice")
    trips.restore(op2, _minutes(20))
    trips.restore(op2, _minutes(30))
    return trips.current()


def trip_drop_undrop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts before a drop (00:04) and after the undrop (00:07)."""
    db = Database(spark, f"{run_dir(spark, 'trip_drop_undrop')}/bikeshare")
    db.create_table("trips", inputs.trips(spark, tables_dir).select(TRIP_COLUMNS), CREATED_AT)
    before = db.table("trips").as_of(_minutes(4), clock=_minutes(4))
    count_before = before.count()
    db.drop("trips", _minutes(5))
    db.undrop("trips", _minutes(6))
    after = db.table("trips").as_of(_minutes(7), clock=_minutes(7))
    return after.agg(F.count(F.lit(1)).alias("count_after_undrop")).select(
        F.lit(count_before).cast("bigint").alias("count_before"), "count_after_undrop"
    )


def trip_history_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows after a 30-day purge run at 2025-01-05, which removes the deleted
    rows from storage."""
    trips = dated_trips_with_delete(spark, tables_dir)
    trips.purge(PURGE_CLOCK, RETENTION_DAYS)
    return trips.current()


def trip_history_database_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A read as of 00:05 at clock 2025-01-05 from a table keeping 60 days,
    beside a table that falls back to the database's 30 days."""
    db, _, _ = trips_with_delete(spark, tables_dir, "trip_history_database_default")
    _, kept, _ = trips_with_delete(spark, tables_dir, "", db=db, name="trips_kept")
    db.set_default_retention(RETENTION_DAYS, _minutes(12))
    kept.set_retention(60, _minutes(12))
    return kept.as_of(_minutes(5), clock=PURGE_CLOCK)


# Reference SQL (DuckDB) for the history jobs: the states they must return.
CUTOFF_SQL = "TIMESTAMP '2024-11-26 00:00:00'"
ALL_TRIPS_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM bike_trips"
AFTER_DELETE_SQL = ALL_TRIPS_SQL + f" WHERE NOT coalesce(starttime > {CUTOFF_SQL}, false)"
DELETED_SQL = ALL_TRIPS_SQL + f" WHERE starttime > {CUTOFF_SQL}"
COUNT_BEFORE_AFTER_SQL = f"""
SELECT count(*) AS before_delete, count(*) FILTER (WHERE NOT coalesce(starttime > {CUTOFF_SQL}, false)) AS after_delete
FROM bike_trips
"""
DROP_UNDROP_SQL = "SELECT count(*) AS count_before, count(*) AS count_after_undrop FROM bike_trips"
