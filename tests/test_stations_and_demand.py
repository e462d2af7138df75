"""Station directory, load reconciliation and demand reports."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wharf.jobs import demand, inputs, loads, stations
from wharf.plans.demand import forecast_departures


CASES = [
    (stations.station_directory, stations.STATION_DIRECTORY_SQL),
    (loads.trip_load_reconciliation, loads.TRIP_LOAD_RECONCILIATION_SQL),
    (demand.weather_demand_effect, demand.WEATHER_DEMAND_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_forecast_against_the_daily_mean(spark, duck, tables_dir):
    """Better than each station's mean number of trips at the same hour of day."""
    found = demand.station_demand_forecast(spark, tables_dir).toPandas()
    duck.register("forecast", found)
    row = duck.sql(
        """
        WITH mean AS (
            SELECT start_station_id, hour(starttime) AS h, count(*) / 54 AS n FROM bike_trips
            WHERE starttime >= DATE '2024-10-01' AND starttime < DATE '2024-11-24' GROUP BY 1, 2),
        actual AS (SELECT start_station_id, date_trunc('hour', starttime) AS hour, count(*) AS n FROM bike_trips GROUP BY 1, 2),
        stations AS (SELECT DISTINCT start_station_id FROM bike_trips WHERE starttime < DATE '2024-11-24')
        SELECT count(*), (SELECT count(*) * 168 FROM stations), count(*) FILTER (WHERE coalesce(a.n, 0) <> actual_trips),
               min(predicted_trips), sqrt(avg((predicted_trips - actual_trips) ** 2)), sqrt(avg((coalesce(m.n, 0) - actual_trips) ** 2)),
               sum(predicted_trips) / sum(m.n)
        FROM forecast f LEFT JOIN mean m ON m.start_station_id = f.start_station_id AND m.h = hour(f.hour)
        LEFT JOIN actual a ON a.start_station_id = f.start_station_id AND a.hour = f.hour
        """
    ).fetchall()[0]
    rows, expected_rows, wrong, least, error, mean_error, total = row
    assert rows == expected_rows and wrong == 0 and least >= 0
    assert error < mean_error and total == pytest.approx(1, abs=0.05)


def test_forecast_does_not_see_the_future(spark, tables_dir):
    trips = inputs.trips(spark, tables_dir)
    days = demand.RECORDS_BEGIN, demand.FORECAST_BEGINS
    past = forecast_departures(trips.where("starttime < '2024-11-24'"), *days)
    known = forecast_departures(trips, *days)
    key = "start_station_id", "hour", "round(predicted_trips, 9) AS p"
    assert past.selectExpr(*key).exceptAll(known.selectExpr(*key)).count() == 0
    assert past.where("actual_trips > 0").count() == 0
