"""Every job with reference SQL, over the small tables full of odd rows
(NULLs, repeated rows, repeated keys), and under a non-UTC session zone."""

from __future__ import annotations

import duckdb
import pytest

from tests import test_external, test_fleet_and_edits, test_history, test_loads, test_procedures_stage, test_quality, test_tasks
from tests import test_stations_and_demand, test_trip_queries
from tests.compare import assert_same
from tests.conftest import TABLES, data_dir

CASES = [
    *test_trip_queries.CASES,
    *test_loads.CASES,
    *test_external.CASES,
    *test_history.CASES,
    *test_procedures_stage.CASES,
    *test_tasks.CASES,
    *test_quality.CASES,
    *test_fleet_and_edits.CASES,
    *test_stations_and_demand.CASES,
]


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir("odd")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, job, sql):
    assert_same(job(spark, data_dir("odd")), odd_duck, sql)


def test_results_do_not_depend_on_the_session_zone(spark, duck, tables_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in (
            (test_trip_queries.trips.trip_duration_by_age, test_trip_queries.trips.TRIP_DURATION_BY_AGE_SQL),
            (test_trip_queries.weather.weather_local_time, test_trip_queries.weather.WEATHER_LOCAL_TIME_SQL),
            (test_trip_queries.trips.trips_per_start_hour, test_trip_queries.trips.TRIPS_PER_START_HOUR_SQL),
        ):
            assert_same(job(spark, tables_dir), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
