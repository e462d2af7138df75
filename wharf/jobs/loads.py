"""Bulk-load jobs over the trip landing area and the general file stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs import inputs
from wharf.operators.loading import copy_into, csv_parser, file_report, rejects_of
from wharf.operators.reconcile import compare_load
from wharf.operators.tables import Table, create_table
from wharf.plans.trips import TRIP_COLUMNS, TRIP_SCHEMA
from wharf.sources.records import csv_records, record_parser
from wharf.sources.stage import list_stage
from wharf.workspace import run_dir

TRIP_PARSER = csv_parser(TRIP_SCHEMA)


def trips_table(spark: SparkSession, root: str) -> Table:
    """A typed trips table whose rows remember the file they were loaded from."""
    return create_table(spark, root, TRIP_SCHEMA, lineage=("_source_file",))


def trip_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landing trip file into a new trips table."""
    table = trips_table(spark, f"{run_dir(spark, 'trip_bulk_load')}/trips")
    copy_into(table, inputs.landing_stage(spark, tables_dir), TRIP_PARSER)
    return table.read()


def trip_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines a trip load refuses, with the reason."""
    return rejects_of(TRIP_PARSER(inputs.landing_stage(spark, tables_dir)))


def trip_load_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file result of loading the landing trip files."""
    return file_report(TRIP_PARSER(inputs.landing_stage(spark, tables_dir)))


def trip_bulk_load_force_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three loads of the same files, the last forced: every row twice."""
    table = trips_table(spark, f"{run_dir(spark, 'trip_bulk_load_force_reload')}/trips")
    stage = inputs.landing_stage(spark, tables_dir)
    copy_into(table, stage, TRIP_PARSER)
    copy_into(table, stage, TRIP_PARSER)
    copy_into(table, stage, TRIP_PARSER, force=True)
    return table.read()


def landing_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the trip landing area with arrival time and line count."""
    return list_stage(inputs.landing_stage(spark, tables_dir)).select("file_name", "staged_at", "n_lines")


def stage_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the general stage with their line counts."""
    return list_stage(inputs.general_stage(spark, tables_dir)).select(
        F.col("file_name").alias("file_path"), "n_lines"
    )


def trip_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exported trip files, whose quoted fields may run over several lines."""
    table = trips_table(spark, f"{run_dir(spark, 'trip_export_load')}/trips")
    copy_into(table, csv_records(inputs.export_files(spark, tables_dir)), record_parser(TRIP_PARSER))
    loaded = table.read_loaded()
    return loaded.select(loaded["_file_name"].alias("file_path"), loaded["_line_no"].alias("record_no"), *TRIP_COLUMNS)


def trip_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, the lines that past loads missed, repeated, changed or made up."""
    parsed = TRIP_PARSER(inputs.landing_stage(spark, tables_dir))
    return compare_load(parsed, inputs.read_table(spark, tables_dir, "loaded_trips"), TRIP_COLUMNS)


# Reference SQL (DuckDB). CSV fields are found with a field pattern (quoted
# or unquoted) rather than a split, then unquoted and converted strictly.
def _csv_fields_sql(line: str) -> str:
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,"]*)', 1)"""
    return (
        f"list_transform({raw}, lambda x: CASE WHEN x = '' THEN NULL "
        """WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') """
        """THEN replace(x[2:-2], '""', '"') ELSE x END)"""
    )


def _bigint_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) END"


def _double_sql(x: str) -> str:
    pattern = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    return f"CASE WHEN regexp_matches({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END"


def _timestamp_sql(x: str) -> str:
    shape = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$"
    hour24 = "^[0-9]{4}-[0-9]{2}-[0-9]{2} 24:00:00([.]0{1,9})?$"
    micros = f"rpad(coalesce(regexp_extract({x}, '[.]([0-9]+)$', 1), ''), 6, '0')"
    return (
        f"CASE WHEN regexp_matches({x}, '{hour24}') THEN CAST(TRY_CAST(substr({x}, 1, 10) AS DATE) + 1 AS TIMESTAMP) "
        f"WHEN regexp_matches({x}, '{shape}') THEN TRY_CAST(substr({x}, 1, 19) || '.' || {micros} AS TIMESTAMP) END"
    )


_TYPE_SQL = {"bigint": _bigint_sql, "double": _double_sql, "timestamp_ntz": _timestamp_sql, "string": lambda x: x}


def parsed_trip_lines_sql(source: str = "trip_landing_lines", file_col: str = "file_name") -> str:
    """DuckDB SQL giving file_name, line_no, staged_at, ok and the 16 typed trip columns per line."""
    typed = []
    checks = []
    for i, f in enumerate(TRIP_SCHEMA.fields, start=1):
        value = f"v[{i}]"
        conv = _TYPE_SQL[f.dataType.simpleString()](value)
        typed.append(f"{conv} AS {f.name}")
        checks.append(f"({value} IS NULL OR ({conv}) IS NOT NULL)")
    return f"""
SELECT file_name, line_no, staged_at, (len(v) = 16 AND {' AND '.join(checks)}) AS ok, {', '.join(typed)}
FROM (SELECT {file_col} AS file_name, line_no, staged_at, {_csv_fields_sql('line')} AS v FROM {source})
"""


TRIP_BULK_LOAD_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM ({parsed_trip_lines_sql()}) WHERE ok"

TRIP_BULK_LOAD_FORCE_RELOAD_SQL = (
    f"SELECT {', '.join(TRIP_COLUMNS)} FROM ({parsed_trip_lines_sql()}), range(2) WHERE ok"
)

TRIP_LOAD_FILE_REPORT_SQL = f"""
SELECT file_name,
       CASE WHEN count(*) FILTER (WHERE NOT ok) = 0 THEN 'LOADED'
            WHEN count(*) FILTER (WHERE ok) = 0 THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status,
       count(*) AS rows_parsed, count(*) FILTER (WHERE ok) AS rows_loaded, count(*) FILTER (WHERE NOT ok) AS errors_seen
FROM ({parsed_trip_lines_sql()}) GROUP BY file_name
"""

LANDING_FILE_LISTING_SQL = """
SELECT file_name, max(staged_at) AS staged_at, count(*) AS n_lines FROM trip_landing_lines GROUP BY file_name
"""

STAGE_LISTING_SQL = "SELECT file_path, count(*) AS n_lines FROM stage_lines GROUP BY file_path"


def _trip_reject_reason_sql() -> str:
    """The reject reason of one parsed line ``v`` (a list of field values)."""
    cases = ["WHEN len(v) <> 16 THEN 'expected 16 fields, found ' || CAST(len(v) AS VARCHAR)"]
    for i, f in enumerate(TRIP_SCHEMA.fields, start=1):
        kind = f.dataType.simpleString()
        if kind == "string":
            continue
        conv = _TYPE_SQL[kind](f"v[{i}]")
        cases.append(f"WHEN v[{i}] IS NOT NULL AND ({conv}) IS NULL THEN 'field {i} ({f.name}) is not a valid {kind}'")
    return "CASE " + " ".join(cases) + " END"


TRIP_LOAD_REJECTS_SQL = f"""
SELECT file_name, line_no, reason FROM (
    SELECT file_name, line_no, {_trip_reject_reason_sql()} AS reason
    FROM (SELECT file_name, line_no, {_csv_fields_sql('line')} AS v FROM trip_landing_lines))
WHERE reason IS NOT NULL
"""

_SAME_TRIP = " AND ".join(f"l.{c} IS NOT DISTINCT FROM v.{c}" for c in TRIP_COLUMNS)

TRIP_LOAD_RECONCILIATION_SQL = f"""
WITH v AS (SELECT * FROM ({parsed_trip_lines_sql()}) WHERE ok),
l AS (SELECT * FROM loaded_trips),
found AS (
    SELECT l.file_name, l.line_no, v.ok IS NOT NULL AS known, v.ok IS NOT NULL AND NOT ({_SAME_TRIP}) AS changed
    FROM l LEFT JOIN v ON v.file_name = l.file_name AND v.line_no = l.line_no),
rows_of AS (
    SELECT file_name, count(*) AS loaded_rows, count(*) - count(DISTINCT line_no) AS repeated_rows,
           count(*) FILTER (WHERE NOT known) AS unknown_rows, count(*) FILTER (WHERE changed) AS changed_rows
    FROM found GROUP BY file_name),
lines_of AS (
    SELECT file_name, count(*) FILTER (WHERE ok) AS valid_lines,
           count(*) FILTER (WHERE ok AND NOT EXISTS (
               SELECT 1 FROM l WHERE l.file_name = p.file_name AND l.line_no = p.line_no)) AS missing_lines
    FROM ({parsed_trip_lines_sql()}) p GROUP BY file_name)
SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(valid_lines, 0) AS valid_lines,
       coalesce(loaded_rows, 0) AS loaded_rows, coalesce(missing_lines, 0) AS missing_lines,
       coalesce(repeated_rows, 0) AS repeated_rows, coalesce(unknown_rows, 0) AS unknown_rows,
       coalesce(changed_rows, 0) AS changed_rows
FROM lines_of a FULL JOIN rows_of b ON a.file_name = b.file_name
"""
