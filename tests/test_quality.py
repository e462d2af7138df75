"""Station and data-quality reports compared with reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wharf.jobs import quality

CASES = [
    (quality.station_daily_trips, quality.STATION_DAILY_TRIPS_SQL),
    (quality.station_pair_flows, quality.STATION_PAIR_FLOWS_SQL),
    (quality.station_daily_balance, quality.STATION_DAILY_BALANCE_SQL),
    (quality.trip_duplicate_rows, quality.TRIP_DUPLICATE_ROWS_SQL),
    (quality.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
