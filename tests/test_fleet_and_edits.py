"""Fleet reports, literal inserts and the stored view."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from wharf.jobs import edits, fleet, trips

CASES = [
    (fleet.rider_age_profile, fleet.RIDER_AGE_PROFILE_SQL),
    (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    (fleet.fleet_in_use_hourly, fleet.FLEET_IN_USE_HOURLY_SQL),
    (edits.trip_insert_values, edits.TRIP_INSERT_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_stored_view_follows_its_table(spark):
    folder = data_dir("sf0.001")
    whole = trips.trip_weather_view(spark, folder)
    left = whole.where("not coalesce(starttime > timestamp_ntz'2024-11-26 00:00:00', false)")
    got = {r.phase: r for r in edits.trip_weather_named_view(spark, folder).collect()}
    for phase, rows in (("before_delete", whole), ("after_delete", left)):
        assert got[phase].view_rows == rows.count() > 0
        assert got[phase].matched_rows == rows.where("observation_time is not null").count()
        assert got[phase].avg_trip_duration_mins == pytest.approx(rows.selectExpr("avg(tripduration) / 60").first()[0])
