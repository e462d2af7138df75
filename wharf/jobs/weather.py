"""Weather jobs over the weather files: load, rejects, local time and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs import inputs
from wharf.operators.loading import copy_into, file_report
from wharf.operators.tables import create_table
from wharf.plans import weather as wx
from wharf.workspace import run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weather documents with local time, as a weather load keeps them."""
    return wx.weather_documents(inputs.weather_stage(spark, tables_dir))


def weather_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every weather document into a new weather table (v, t)."""
    table = create_table(spark, f"{run_dir(spark, 'weather_bulk_load')}/weather", wx.WEATHER_SCHEMA)
    copy_into(table, inputs.weather_stage(spark, tables_dir), wx.json_parser("v", wx.weather_time_transform()))
    return table.read()


def weather_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines that are not one strict JSON document, with a reason."""
    parsed = wx.parse_weather(inputs.weather_stage(spark, tables_dir))
    return parsed.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))


def weather_load_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file outcome of loading the weather files."""
    return file_report(wx.parse_weather(inputs.weather_stage(spark, tables_dir)))


def weather_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's UTC time, New York wall-clock time and local hour."""
    return wx.local_time(documents(spark, tables_dir))


def weather_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New York's observations as 16 typed columns, temperatures in Celsius."""
    return wx.flatten_city(documents(spark, tables_dir))


def weather_flatten_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city's observations as 16 typed columns, temperatures in Celsius."""
    return wx.flatten(documents(spark, tables_dir))


def weather_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rochester's observations, warmest first, temperatures offset by 214.84."""
    return wx.city_report(documents(spark, tables_dir))


def weather_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rochester's observations per weather type, most frequent first."""
    return wx.type_counts(documents(spark, tables_dir))


def weather_hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours missing or observed more than once, per city, in UTC."""
    return wx.hourly_gaps(documents(spark, tables_dir))


# Reference SQL (DuckDB) for the weather jobs, over the input tables as views.
# A line is a valid document when it is valid JSON and no object in it repeats
# a key; DuckDB's parser keeps repeated keys, so they are found in json_tree.
VALID_DOCUMENTS_SQL = r"""
dup_lines AS (
    SELECT DISTINCT file_name, line_no FROM (
        SELECT l.file_name, l.line_no, t.parent, t.key
        FROM weather_raw l, json_tree(l.doc) t
        WHERE json_valid(l.doc) AND t.key IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)),
docs AS (
    SELECT w.file_name, w.line_no, w.doc,
           CASE WHEN json_type(w.doc, '$.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     OR regexp_matches(w.doc ->> '$.time', '^[0-9]+([.][0-9]+)?$')
                THEN make_timestamp(CAST(round(CAST(w.doc ->> '$.time' AS DOUBLE) * 1000000) AS BIGINT))
                ELSE try_strptime(w.doc ->> '$.time', '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM weather_raw w
    WHERE json_valid(w.doc)
      AND NOT EXISTS (SELECT 1 FROM dup_lines d WHERE d.file_name = w.file_name AND d.line_no = w.line_no)),
local_docs AS (
    SELECT *, timezone('America/New_York', timezone('UTC', utc_time)) AS t FROM docs)
"""

FLAT_SQL = VALID_DOCUMENTS_SQL + r""",
flat AS (
    SELECT t AS observation_time,
           CAST(round(TRY_CAST(doc ->> '$.city.id' AS DOUBLE)) AS BIGINT) AS city_id,
           doc ->> '$.city.name' AS city_name,
           doc ->> '$.city.country' AS country,
           TRY_CAST(doc ->> '$.city.coord.lat' AS DOUBLE) AS city_lat,
           TRY_CAST(doc ->> '$.city.coord.lon' AS DOUBLE) AS city_lon,
           CAST(round(TRY_CAST(doc ->> '$.clouds.all' AS DOUBLE)) AS BIGINT) AS clouds,
           TRY_CAST(doc ->> '$.main.temp' AS DOUBLE) - 273.15 AS temp_avg,
           TRY_CAST(doc ->> '$.main.temp_min' AS DOUBLE) - 273.15 AS temp_min,
           TRY_CAST(doc ->> '$.main.temp_max' AS DOUBLE) - 273.15 AS temp_max,
           CAST(round(TRY_CAST(doc ->> '$.weather[0].id' AS DOUBLE)) AS BIGINT) AS weather_id,
           doc ->> '$.weather[0].main' AS weather,
           doc ->> '$.weather[0].description' AS weather_desc,
           doc ->> '$.weather[0].icon' AS weather_icon,
           TRY_CAST(doc ->> '$.wind.deg' AS DOUBLE) AS wind_dir,
           TRY_CAST(doc ->> '$.wind.speed' AS DOUBLE) AS wind_speed
    FROM local_docs)
"""

WEATHER_FLATTEN_SQL = "WITH " + FLAT_SQL + "SELECT * FROM flat WHERE city_id = 5128638"

WEATHER_FLATTEN_ALL_CITIES_SQL = "WITH " + FLAT_SQL + "SELECT * FROM flat"

WEATHER_LOCAL_TIME_SQL = "WITH " + VALID_DOCUMENTS_SQL + r"""
SELECT file_name, line_no,
       CAST(round(TRY_CAST(doc ->> '$.city.id' AS DOUBLE)) AS BIGINT) AS city_id,
       utc_time, t AS local_time, date_trunc('hour', t) AS local_hour
FROM local_docs
"""

WEATHER_CITY_REPORT_SQL = "WITH " + VALID_DOCUMENTS_SQL + r"""
SELECT t AS observation_time,
       doc ->> '$.city.name' AS city_name,
       doc ->> '$.city.country' AS country,
       TRY_CAST(doc ->> '$.main.temp' AS DOUBLE) - 214.84 AS temp_avg,
       TRY_CAST(doc ->> '$.main.temp_min' AS DOUBLE) - 214.84 AS temp_min,
       TRY_CAST(doc ->> '$.main.temp_max' AS DOUBLE) - 214.84 AS temp_max,
       doc ->> '$.weather[0].main' AS weather,
       doc ->> '$.weather[0].description' AS weather_desc,
       TRY_CAST(doc ->> '$.wind.deg' AS DOUBLE) AS wind_dir,
       TRY_CAST(doc ->> '$.wind.speed' AS DOUBLE) AS wind_speed
FROM local_docs
WHERE doc ->> '$.city.name' = 'Rochester'
ORDER BY temp_avg DESC NULLS FIRST
"""

WEATHER_TYPE_COUNTS_SQL = "WITH " + VALID_DOCUMENTS_SQL + r"""
SELECT doc ->> '$.weather[0].main' AS weather, count(*) AS weather_count
FROM local_docs
WHERE doc ->> '$.city.name' = 'Rochester'
GROUP BY 1 ORDER BY weather_count DESC
"""

WEATHER_LOAD_FILE_REPORT_SQL = "WITH " + VALID_DOCUMENTS_SQL + r"""
, per_file AS (
    SELECT w.file_name, count(*) AS rows_parsed, count(d.line_no) AS rows_loaded
    FROM weather_raw w LEFT JOIN docs d ON d.file_name = w.file_name AND d.line_no = w.line_no
    GROUP BY w.file_name)
SELECT file_name,
       CASE WHEN rows_parsed = rows_loaded THEN 'LOADED' WHEN rows_loaded = 0 THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status,
       rows_parsed, rows_loaded, rows_parsed - rows_loaded AS errors_seen
FROM per_file
"""

WEATHER_HOURLY_GAPS_SQL = "WITH " + VALID_DOCUMENTS_SQL + r"""
, observed AS (
    SELECT CAST(round(TRY_CAST(doc ->> '$.city.id' AS DOUBLE)) AS BIGINT) AS city_id,
           date_trunc('hour', utc_time) AS utc_hour, count(*) AS observations
    FROM local_docs
    WHERE TRY_CAST(doc ->> '$.city.id' AS DOUBLE) IS NOT NULL AND utc_time IS NOT NULL
    GROUP BY 1, 2),
span AS (SELECT city_id, min(utc_hour) AS lo, max(utc_hour) AS hi FROM observed GROUP BY 1),
every_hour AS (SELECT city_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS utc_hour FROM span)
SELECT e.city_id, e.utc_hour, coalesce(o.observations, 0) AS observations
FROM every_hour e LEFT JOIN observed o ON o.city_id = e.city_id AND o.utc_hour = e.utc_hour
WHERE coalesce(o.observations, 0) <> 1
"""
