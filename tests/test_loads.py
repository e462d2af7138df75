"""Bulk loads of the landing trip files compared with reference SQL, plus load rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wharf.jobs import inputs, loads
from wharf.operators.loading import copy_into, csv_parser
from wharf.plans.trips import TRIP_SCHEMA
from wharf.sources.stage import stage_from_table

CASES = [
    (loads.trip_bulk_load, loads.TRIP_BULK_LOAD_SQL),
    (loads.trip_bulk_load_force_reload, loads.TRIP_BULK_LOAD_FORCE_RELOAD_SQL),
    (loads.trip_load_file_report, loads.TRIP_LOAD_FILE_REPORT_SQL),
    (loads.landing_file_listing, loads.LANDING_FILE_LISTING_SQL),
    (loads.stage_listing, loads.STAGE_LISTING_SQL),
    (loads.trip_load_rejects, loads.TRIP_LOAD_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_rejects_and_loaded_lines_partition_all_lines(spark, duck, tables_dir):
    rejects = loads.trip_load_rejects(spark, tables_dir)
    loaded = loads.trip_bulk_load(spark, tables_dir)
    total = inputs.landing_stage(spark, tables_dir).count()
    assert rejects.count() + loaded.count() == total
    expected_bad = duck.sql(
        f"SELECT count(*) FROM ({loads.parsed_trip_lines_sql()}) WHERE NOT ok"
    ).fetchall()[0][0]
    assert rejects.count() == expected_bad
    assert rejects.where(F.col("reason").isNull()).count() == 0


def _lines(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return stage_from_table(df)


GOOD = "300,2024-11-05 10:00:00,2024-11-05 10:05:00,1,\"A, \"\"quoted\"\" St\",40.7,-74.0,,,,,7,Day Pass,Customer,,1"


def test_csv_rules_on_odd_lines(spark):
    # Made-up lines for the test: quoting, hour 24, nine fraction digits, ragged and bad numbers.
    rows = [
        ("f.csv", 1, GOOD),
        ("f.csv", 2, "1,2024-11-05 23:59:59.123456789,2024-11-05 24:00:00.000,1,A,1,1,2,B,1,1,7,n, Customer,1900,0"),
        ("f.csv", 3, "x,2024-11-05 10:00:00,2024-11-05 10:05:00,1,A,1,1,2,B,1,1,7,n,u,1990,0"),
        ("f.csv", 4, "1,2,3"),
        ("f.csv", 5, "1,2024-11-05 24:30:00,2024-11-05 10:05:00,1,A,1,1,2,B,1,1,7,n,u,1990,0"),
        ("f.csv", 6, ",2024-11-05 10:00:00,2024-11-05 10:05:00,1,A,1,1,2,B,1,1,7,n,u,1990,"),
        ("f.csv", 7, ""),
    ]
    parsed = csv_parser(TRIP_SCHEMA)(_lines(spark, rows)).orderBy("line_no").collect()
    assert parsed[0]._reason is None
    assert parsed[0].start_station_name == 'A, "quoted" St'
    assert parsed[0].end_station_id is None and parsed[0].birth_year is None
    assert parsed[1]._reason is None
    assert str(parsed[1].starttime) == "2024-11-05 23:59:59.123456"
    assert str(parsed[1].stoptime) == "2024-11-06 00:00:00"
    assert parsed[1].usertype == " Customer"
    assert parsed[2]._reason is not None and "tripduration" in parsed[2]._reason
    assert parsed[3]._reason.startswith("expected 16 fields")
    assert parsed[4]._reason is not None
    assert parsed[5]._reason is None and parsed[5].tripduration is None and parsed[5].gender is None
    assert parsed[6]._reason == "expected 16 fields, found 1"


def test_rerun_adds_nothing_and_force_repeats(spark, scratch):
    rows = [("a.csv", 1, GOOD), ("b.csv", 1, GOOD), ("b.csv", 2, "bad")]
    stage = _lines(spark, rows)
    table = loads.trips_table(spark, f"{scratch}/t")
    first = copy_into(table, stage, loads.TRIP_PARSER)
    assert table.read().count() == 2
    statuses = {r.file_name: r.status for r in first.report.collect()}
    assert statuses == {"a.csv": "LOADED", "b.csv": "PARTIALLY_LOADED"}
    copy_into(table, stage, loads.TRIP_PARSER)
    assert table.read().count() == 2
    copy_into(table, stage, loads.TRIP_PARSER, force=True)
    assert table.read().count() == 4
    assert table.rejects().count() == 2
    assert {r.line_no for r in table.rejects().collect()} == {2}
