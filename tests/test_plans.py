"""Physical plans: no job evaluates Python per row or per batch, and the
trips scan reads only the columns and rows a report needs."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.test_odd_tables import CASES
from wharf.jobs import trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_python_in_plan(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_trip_view_report_prunes_columns_and_pushes_filters(spark):
    df = trips.trip_duration_by_age(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    trip_scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "bike_trips" in line][0]
    assert "ReadSchema: struct<tripduration:bigint,starttime:timestamp_ntz,birth_year:bigint>" in trip_scan
    assert "GreaterThan(birth_year,1930)" in trip_scan
    assert "partial_avg" in plan and "partial_count" in plan


def test_long_trip_filter_reaches_the_scan(spark):
    plan = trips.long_trips_over_1200(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tripduration), GreaterThan(tripduration,1200)]" in plan
