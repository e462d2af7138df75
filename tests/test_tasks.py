"""The recurring job in batch and incremental form."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same
from wharf.jobs import tasks
from wharf.operators.tables import create_table
from wharf.plans import trips as tp
from wharf.streaming.changes import follow_appends
from wharf.streaming.interval import run_every, suspend_after

CASES = [
    (tasks.task_append_duration_age, tasks.TASK_APPEND_DURATION_AGE_SQL),
    (tasks.task_ages_from_changes, tasks.TASK_AGES_FROM_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_batch_runs_are_sorted_by_age_descending_nulls_first(spark, tables_dir):
    ages = [r.age for r in tasks.task_append_duration_age(spark, tables_dir).collect()]
    nulls = [a for a in ages if a is None]
    assert ages[: len(nulls)] == nulls
    rest = ages[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_incremental_job_processes_each_append_once(spark, scratch):
    source = create_table(spark, f"{scratch}/src", tp.TRIP_SCHEMA)
    target = create_table(spark, f"{scratch}/dst", tp.AGE_SCHEMA)
    base = spark.createDataFrame([], tp.TRIP_SCHEMA)

    def rows(n, year):
        return spark.createDataFrame(
            [(60 * i, None, None, 1, "s", 0.0, 0.0, 2, "e", 0.0, 0.0, 9, "p", "Subscriber", year, 1) for i in range(n)],
            tp.TRIP_SCHEMA,
        )

    checkpoint = f"{scratch}/ckpt"
    source.append(rows(3, 1990))
    follow_appends(source, target, tp.duration_and_age, checkpoint).awaitTermination()
    follow_appends(source, target, tp.duration_and_age, checkpoint).awaitTermination()
    assert target.read().count() == 3
    source.append(rows(2, None))
    source.append(rows(4, 1980))
    follow_appends(source, target, tp.duration_and_age, checkpoint).awaitTermination()
    assert target.read().count() == 7
    assert base.count() == 0


def test_change_feed_passes_a_replayed_append_once(spark, scratch):
    source = create_table(spark, f"{scratch}/src3", tp.AGE_SCHEMA)
    target = create_table(spark, f"{scratch}/dst3", tp.AGE_SCHEMA)
    for _ in range(2):
        source.append(spark.createDataFrame([(1, 30), (2, 40)], tp.AGE_SCHEMA), token="again")
    follow_appends(source, target, lambda rows: rows, f"{scratch}/ckpt3").awaitTermination()
    assert source.read().count() == target.read().count() == 2


def test_recurring_runs_keep_their_count_over_a_restart(spark, scratch):
    seen = []
    for runs in (2, 3):
        suspend_after(run_every(spark, seen.append, "1 second", f"{scratch}/every", runs), runs)
    assert seen == [0, 1, 2]


def test_a_failed_run_is_reported(spark, scratch):
    def fail(number):
        raise ValueError("made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        suspend_after(run_every(spark, fail, "1 second", f"{scratch}/failing"), 1)
