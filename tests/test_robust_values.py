"""Values that once depended on the session zone, broke a load or lost text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wharf.functions import documents, text
from wharf.jobs import history, trips


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def other_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", request.param)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_same_rows_in_every_zone(spark, tables_dir, other_zone):
    jobs = (trips.trips_one_day_subset, history.trip_delete_after_cutoff, history.trip_restore_twice)
    counts = [job(spark, tables_dir).count() for job in jobs]
    written_before = history.trip_read_at_offset(spark, tables_dir)
    n = written_before.count()
    other_zone()
    assert [job(spark, tables_dir).count() for job in jobs] == counts
    assert written_before.count() == n


def split(line: str) -> list[str]:
    """Fields parted by commas outside quotes; a quote that never closes is plain text."""
    fields, start, at = [], 0, 0
    while at < len(line):
        if line[at] == '"' and (end := line.find('"', at + 1)) > 0:
            at = end
        elif line[at] == ",":
            fields.append(line[start:at])
            start = at + 1
        at += 1
    return [*fields, line[start:]]


def test_fields_of_odd_lines(spark):
    """Made-up lines with long, doubled, misplaced and unclosed quotes."""
    lines = ['"' + "a," * 50_000 + '",b', '"' + '""' * 10_000 + '",b', '"a"x,b', 'ab"c,d"e,f', '"a,b', "", ",", 'a,"",c', '"a""b",c', 'x"']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", text.raw_fields(F.col("line")).alias("f"))
    for row in rows.collect():
        assert row.f == split(row.line), row.line[:50]


def test_document_times(spark):
    """Made-up documents: times that cannot be read are NULL and do not fail."""
    cases = {
        '{"time": 1e30}': None, '{"time": true}': None, '{"time": "x"}': None, '{"time": null}': None, "{}": None,
        '{"time": "2024-11-03T05:00Z"}': dt.datetime(2024, 11, 3, 5), '{"time": 60}': dt.datetime(1970, 1, 1, 0, 1),
        '{"time": "60.5"}': dt.datetime(1970, 1, 1, 0, 1, 0, 500000), '{"time": "2024-11-03T05:00:01+01:00"}': dt.datetime(2024, 11, 3, 4, 0, 1),
    }
    rows = spark.createDataFrame([(x,) for x in cases], "line string")
    got = rows.select("line", documents.document_time_utc(F.parse_json("line")).alias("t")).collect()
    assert {r.line: r.t for r in got} == cases
