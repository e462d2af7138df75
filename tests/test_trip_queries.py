"""Trip and weather jobs compared with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wharf.jobs import trips, weather

CASES = [
    (trips.trip_table_scan, trips.TRIP_TABLE_SCAN_SQL),
    (trips.long_trips_over_1200, trips.LONG_TRIPS_OVER_1200_SQL),
    (trips.long_trips_over_1000, trips.LONG_TRIPS_OVER_1000_SQL),
    (trips.trip_row_count, trips.TRIP_ROW_COUNT_SQL),
    (trips.trips_one_day_subset, trips.TRIPS_ONE_DAY_SUBSET_SQL),
    (trips.trips_per_start_hour, trips.TRIPS_PER_START_HOUR_SQL),
    (trips.trip_weather_view, trips.TRIP_WEATHER_VIEW_SQL),
    (trips.trip_duration_by_age, trips.TRIP_DURATION_BY_AGE_SQL),
    (trips.trip_duration_by_age_and_weather, trips.TRIP_DURATION_BY_AGE_AND_WEATHER_SQL),
    (trips.trips_by_weather_desc, trips.TRIPS_BY_WEATHER_DESC_SQL),
    (trips.weather_condition_trip_counts, trips.WEATHER_CONDITION_TRIP_COUNTS_SQL),
    (trips.trips_per_weather_type, trips.TRIPS_PER_WEATHER_TYPE_SQL),
    (trips.hourly_trip_weather_summary, trips.HOURLY_TRIP_WEATHER_SUMMARY_SQL),
    (weather.weather_flatten, weather.WEATHER_FLATTEN_SQL),
    (weather.weather_flatten_all_cities, weather.WEATHER_FLATTEN_ALL_CITIES_SQL),
    (weather.weather_local_time, weather.WEATHER_LOCAL_TIME_SQL),
    (weather.weather_city_report, weather.WEATHER_CITY_REPORT_SQL),
    (weather.weather_type_counts, weather.WEATHER_TYPE_COUNTS_SQL),
    (weather.weather_load_file_report, weather.WEATHER_LOAD_FILE_REPORT_SQL),
    (weather.weather_hourly_gaps, weather.WEATHER_HOURLY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
