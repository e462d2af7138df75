"""Procedure jobs: the guarded insert over every recorded call, and row
counts of tables named at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.jobs import inputs
from wharf.operators.procedures import FAILED_PREFIX, guard_above, guarded_insert
from wharf.operators.tables import create_table, row_counts
from wharf.workspace import run_dir

NUMERIC_SCHEMA = T.StructType([T.StructField("num_col1", T.DecimalType(14, 7))])
GUARD_THRESHOLD = 4.0
COUNTED_TABLES = ["bike_trips", "trip_landing_lines", "weather_raw", "ext_order_lines", "stage_lines", "proc_calls"]


def guarded_insert_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the guarded insert for every call; outcome is the status with any
    failure message cut to 'Failed'."""
    target = create_table(spark, f"{run_dir(spark, 'guarded_insert_calls')}/stproc_test_table1", NUMERIC_SCHEMA)
    calls = inputs.procedure_calls(spark, tables_dir)
    results = guarded_insert(calls, "float_param", target, guard_above(GUARD_THRESHOLD))
    outcome = F.when(F.col("status").startswith(FAILED_PREFIX), F.lit("Failed")).otherwise(F.col("status"))
    return results.select("call_id", outcome.alias("outcome"), "num_col1")


def table_row_counts(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Row count of each named input table, as a double."""
    names = names or COUNTED_TABLES
    tables = {name: inputs.read_table(spark, tables_dir, name) for name in COUNTED_TABLES}
    return row_counts(spark, tables, names)


# Reference SQL (DuckDB).
GUARDED_INSERT_CALLS_SQL = """
SELECT call_id,
       CASE WHEN float_param IS NULL THEN NULL
            WHEN NOT isnan(float_param) AND float_param > 4
                 THEN CASE WHEN abs(round(float_param, 7)) < 10000000 THEN 'Succeeded.' ELSE 'Failed' END
            ELSE 'Too Small' END AS outcome,
       CASE WHEN NOT isnan(float_param) AND float_param > 4 AND abs(round(float_param, 7)) < 10000000
            THEN CAST(round(float_param, 7) AS DECIMAL(14,7)) END AS num_col1
FROM proc_calls
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS DOUBLE) AS row_count FROM {name}" for name in COUNTED_TABLES
)
