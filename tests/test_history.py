"""Row history: time-travel reads, restore, clone, drop/undrop and retention."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wharf.jobs import history
from wharf.operators.history import Database, HistoryError

CASES = [
    (history.trip_delete_after_cutoff, history.AFTER_DELETE_SQL),
    (history.trip_deleted_rows, history.DELETED_SQL),
    (history.trip_count_before_after_delete, history.COUNT_BEFORE_AFTER_SQL),
    (history.trip_read_at_offset, history.ALL_TRIPS_SQL),
    (history.trip_read_after_delete_offset, history.AFTER_DELETE_SQL),
    (history.trip_read_before_statement, history.ALL_TRIPS_SQL),
    (history.trip_clone_before_delete, history.ALL_TRIPS_SQL),
    (history.trip_restore_by_swap, history.ALL_TRIPS_SQL),
    (history.trip_restore_twice, history.ALL_TRIPS_SQL),
    (history.trip_drop_undrop, history.DROP_UNDROP_SQL),
    (history.trip_history_purge, history.AFTER_DELETE_SQL),
    (history.trip_history_database_default, history.ALL_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


T0 = dt.datetime(2024, 1, 1)


def _db(spark, scratch, rows):
    db = Database(spark, f"{scratch}/db", default_retention_days=1)
    df = spark.createDataFrame(rows, "k bigint, v string")
    return db, db.create_table("t", df, T0)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


ROWS = [(1, "a"), (1, "a"), (2, None), (None, "c"), (3, "d")]


def test_delete_keeps_null_predicate_rows_and_repeats(spark, scratch):
    _, t = _db(spark, scratch, ROWS)
    op = t.delete(F.col("k") >= 2, T0 + dt.timedelta(minutes=1))
    assert _sorted(t.current()) == sorted([(1, "a"), (1, "a"), (None, "c")], key=str)
    assert len(_sorted(t.removed_by(op))) == 2


def test_as_of_sees_a_change_at_its_time_but_before_does_not(spark, scratch):
    _, t = _db(spark, scratch, ROWS)
    at = T0 + dt.timedelta(minutes=1)
    op = t.delete(F.col("k") == 1, at)
    assert t.as_of(at, clock=at).count() == 3
    assert t.before(op, clock=at).count() == 5


def test_restore_twice_gives_the_original_multiset(spark, scratch):
    _, t = _db(spark, scratch, ROWS)
    op = t.delete(F.lit(True), T0 + dt.timedelta(minutes=1))
    assert t.current().count() == 0
    t.restore(op, T0 + dt.timedelta(minutes=2))
    t.restore(op, T0 + dt.timedelta(minutes=3))
    assert _sorted(t.current()) == sorted(ROWS, key=str)


def test_unknown_operation_and_reads_outside_history_fail(spark, scratch):
    _, t = _db(spark, scratch, ROWS)
    with pytest.raises(HistoryError):
        t.before("no-such-op", clock=T0)
    with pytest.raises(HistoryError):
        t.as_of(T0 - dt.timedelta(seconds=1), clock=T0)
    with pytest.raises(HistoryError):
        t.as_of(T0, clock=T0 + dt.timedelta(days=2))


def test_drop_undrop_and_name_clash(spark, scratch):
    db, _ = _db(spark, scratch, ROWS)
    db.drop("t", T0 + dt.timedelta(minutes=1))
    with pytest.raises(HistoryError):
        db.table("t")
    db.create_table("t", spark.createDataFrame([(9, "z")], "k bigint, v string"), T0 + dt.timedelta(minutes=2))
    with pytest.raises(HistoryError):
        db.undrop("t", T0 + dt.timedelta(minutes=3))


def test_purge_and_database_default(spark, scratch, tables_dir):
    _, trips, op2 = history.trips_with_delete(spark, tables_dir, "purge-test")
    trips.set_retention(30, history._minutes(12))
    trips.purge(history.PURGE_CLOCK)
    with pytest.raises(HistoryError):
        trips.before(op2, clock=history.PURGE_CLOCK)
    db, first, _ = history.trips_with_delete(spark, tables_dir, "default-test")
    db.set_default_retention(30, history._minutes(12))
    with pytest.raises(HistoryError):
        first.as_of(history._minutes(5), clock=history.PURGE_CLOCK)


def test_delete_rewrites_only_the_files_it_touches(spark, scratch):
    db = Database(spark, f"{scratch}/db2")
    rows = spark.range(0, 800, 1, 8).selectExpr("id DIV 100 AS part", "id")
    t = db.create_table("t", rows, T0)
    _, before = t._manifest()
    assert len(before) == 8
    t.delete(F.col("part") == 1, T0 + dt.timedelta(minutes=1))
    _, after = t._manifest()
    assert len(set(before) & set(after)) == 7
    assert t.current().count() == 700
    assert t.as_of(T0, clock=T0 + dt.timedelta(minutes=2)).count() == 800
