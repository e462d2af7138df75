"""History kept by closing day: earlier states, and purges that free storage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wharf.jobs import history
from wharf.operators.retention import DatedHistory


def test_purged_rows_leave_the_disk(spark, duck, tables_dir):
    trips = history.dated_trips_with_delete(spark, tables_dir)
    minute = dt.timedelta(minutes=1)
    assert_same(trips.as_of(history.DELETED_AT - minute), duck, history.ALL_TRIPS_SQL)
    assert_same(trips.as_of(history.DELETED_AT), duck, history.AFTER_DELETE_SQL)
    folder = spark.sql(f"DESCRIBE EXTENDED {trips.name}").where("col_name = 'Location'").first().data_type
    late = F.col("starttime") > F.lit("2024-11-26").cast("timestamp_ntz")
    assert spark.read.parquet(folder).where(late).count() > 0
    trips.purge(history.PURGE_CLOCK, 30)
    assert spark.read.parquet(folder).where(late).count() == 0
    assert_same(trips.current(), duck, history.AFTER_DELETE_SQL)
    with pytest.raises(ValueError, match="kept since 2024-12-06"):
        trips.as_of(dt.datetime(2024, 12, 5, 23))
    assert trips.as_of(dt.datetime(2024, 12, 6)).count() == trips.current().count()


def test_only_expired_days_go(spark):
    day = dt.datetime(2024, 1, 1)
    rows = DatedHistory(spark.range(6).selectExpr("nullif(id, 5) AS id", "id % 2 AS odd"), day)
    for i in range(3):
        rows.delete(F.col("id") == i, day + dt.timedelta(days=i + 1))
    rows.purge(day + dt.timedelta(days=4), 2)
    counts = [rows.as_of(day + dt.timedelta(days=d)).count() for d in (2, 3)]
    assert counts == [4, 3] and sorted(str(r.id) for r in rows.current().collect()) == ["3", "4", "None"]
