"""The recurring trip job: duration and rider age of the one-day subset.

The batch form runs on a fixed interval until it is suspended. It rereads the
whole subset on every run, so each run appends another copy (the job keeps no
memory of what earlier runs read). The incremental form
follows the subset table's appended rows with Structured Streaming, so every
subset row is processed once however many runs happen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs import inputs
from wharf.jobs.trips import SUBSET_HIGH, SUBSET_LOW
from wharf.operators.tables import Table, create_table
from wharf.plans import trips as tp
from wharf.streaming.changes import follow_appends
from wharf.streaming.interval import run_every, suspend_after
from wharf.workspace import run_dir

RUNS = 3


def subset_table(spark: SparkSession, tables_dir: str, root: str) -> Table:
    """The subset table holding the trips of one day."""
    subset = create_table(spark, f"{root}/subset_table", tp.TRIP_SCHEMA)
    subset.append(tp.started_between(inputs.trips(spark, tables_dir), SUBSET_LOW, SUBSET_HIGH))
    return subset


def run_task_once(subset: Table, target: Table, token: str | None = None) -> None:
    """One run of the recurring job: append duration and age of every subset
    trip with a birth year. A run repeated under the same ``token`` counts once."""
    target.append(tp.duration_and_age(subset.read()), token=token)


def task_append_duration_age(spark: SparkSession, tables_dir: str, interval: str = "1 second") -> DataFrame:
    """The recurring job, suspended after three runs; the target holds three copies,
    listed by age descending with NULL first. In service its interval is a minute."""
    root = run_dir(spark, "task_append_duration_age")
    subset = subset_table(spark, tables_dir, root)
    target = create_table(spark, f"{root}/tripduration_by_age", tp.AGE_SCHEMA)
    job = lambda number: run_task_once(subset, target, token=f"run {number}")
    suspend_after(run_every(spark, job, interval, f"{root}/checkpoint", RUNS), RUNS)
    return target.read().orderBy(F.col("age").desc_nulls_first())


def task_ages_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs of the incremental job over the subset's appended rows."""
    root = run_dir(spark, "task_ages_from_changes")
    subset = subset_table(spark, tables_dir, root)
    target = create_table(spark, f"{root}/tripduration_by_age", tp.AGE_SCHEMA)
    for _ in range(RUNS):
        query = follow_appends(subset, target, tp.duration_and_age, f"{root}/checkpoint")
        query.awaitTermination()
    return target.read()


# Reference SQL (DuckDB).
_SUBSET_AGES = """
SELECT tripduration, 2019 - birth_year AS age FROM bike_trips
WHERE starttime BETWEEN TIMESTAMP '2024-11-29 00:00:00' AND TIMESTAMP '2024-11-30 00:00:00'
  AND birth_year IS NOT NULL
"""
TASK_APPEND_DURATION_AGE_SQL = f"SELECT s.* FROM ({_SUBSET_AGES}) s, range(3) ORDER BY age DESC NULLS FIRST"
TASK_AGES_FROM_CHANGES_SQL = _SUBSET_AGES
