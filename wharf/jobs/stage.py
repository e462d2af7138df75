"""Jobs over the general file stage: positional queries and copies, copies
by path pattern, and strict JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions import text
from wharf.jobs import inputs
from wharf.operators.loading import copy_into, json_parser, positional_parser
from wharf.operators.tables import create_table
from wharf.sources.stage import select_files
from wharf.workspace import run_dir

SEVEN_STRINGS = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, 8)])
DOCUMENT_SCHEMA = T.StructType([T.StructField("category", T.VariantType())])
SINGLE_FILE = "result00001.csv.gz"
CSV_PATTERN = ".*/.*/.*[.]csv[.]gz"
JSON_FOLDER = "json/"


def stage_select_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 1 and 2 of one staged file, by position, without loading it."""
    lines = inputs.general_stage(spark, tables_dir).where(F.col("file_name") == SINGLE_FILE)
    values = text.csv_values(F.col("line"))
    return lines.select("line_no", text.field(values, 1).alias("f1"), text.field(values, 2).alias("f2"))


def stage_positional_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 2 of one staged file copied into column c1; c2..c7 stay NULL."""
    table = create_table(spark, f"{run_dir(spark, 'stage_positional_copy')}/testtable", SEVEN_STRINGS)
    lines = inputs.general_stage(spark, tables_dir).where(F.col("file_name") == SINGLE_FILE)
    field2 = positional_parser(["c1"], [2])(lines).select("c1")
    table.insert_columns(field2, ["c1"])
    return table.read()


def stage_pattern_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged files whose whole path matches the pattern, seven text fields per line."""
    table = create_table(spark, f"{run_dir(spark, 'stage_pattern_copy')}/testtable", SEVEN_STRINGS)
    files = select_files(inputs.general_stage(spark, tables_dir), pattern=CSV_PATTERN)
    parser = positional_parser([f"c{i}" for i in range(1, 8)], list(range(1, 8)), width=7)
    copy_into(table, files, parser)
    copy_into(table, files, parser)
    return table.read()


def stage_json_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSON documents under json/ with the strict JSON format."""
    table = create_table(spark, f"{run_dir(spark, 'stage_json_copy')}/testjson", DOCUMENT_SCHEMA)
    files = select_files(inputs.general_stage(spark, tables_dir), prefix=JSON_FOLDER)
    copy_into(table, files, json_parser("category"))
    return table.read()


# Reference SQL (DuckDB).
_FIELDS = """list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                   THEN replace(x[2:-2], '""', '"') ELSE x END)"""

STAGE_SELECT_POSITIONAL_SQL = f"""
SELECT line_no, v[1] AS f1, v[2] AS f2
FROM (SELECT line_no, {_FIELDS} AS v FROM stage_lines WHERE file_path = '{SINGLE_FILE}')
"""

STAGE_POSITIONAL_COPY_SQL = f"""
SELECT v[2] AS c1, NULL::VARCHAR AS c2, NULL::VARCHAR AS c3, NULL::VARCHAR AS c4,
       NULL::VARCHAR AS c5, NULL::VARCHAR AS c6, NULL::VARCHAR AS c7
FROM (SELECT {_FIELDS} AS v FROM stage_lines WHERE file_path = '{SINGLE_FILE}')
"""

STAGE_PATTERN_COPY_SQL = f"""
SELECT v[1] AS c1, v[2] AS c2, v[3] AS c3, v[4] AS c4, v[5] AS c5, v[6] AS c6, v[7] AS c7
FROM (SELECT {_FIELDS} AS v FROM stage_lines WHERE regexp_full_match(file_path, '{CSV_PATTERN}'))
WHERE len(v) = 7
"""
