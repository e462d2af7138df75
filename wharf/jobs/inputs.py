"""Input tables of the bike-share warehouse, one Parquet file each in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.sources.records import files_from_table
from wharf.sources.stage import stage_from_table


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded trips table."""
    return read_table(spark, tables_dir, "bike_trips")


def landing_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip CSV files in the landing area, as stage lines with arrival times."""
    return stage_from_table(read_table(spark, tables_dir, "trip_landing_lines"), staged_at_col="staged_at")


def weather_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather JSON files, one document per line, as stage lines."""
    return stage_from_table(read_table(spark, tables_dir, "weather_raw"), line_col="doc")


def order_line_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line CSV files read in place, as stage lines."""
    return stage_from_table(read_table(spark, tables_dir, "ext_order_lines"), file_col="file_path")


def general_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general file stage, as stage lines."""
    return stage_from_table(read_table(spark, tables_dir, "stage_lines"), file_col="file_path")


def procedure_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded calls of the guarded-insert procedure."""
    return read_table(spark, tables_dir, "proc_calls")


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported trip CSV files, each a stage row of its own."""
    return files_from_table(read_table(spark, tables_dir, "trip_export_files"))


def status_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station status files, each a stage row of its own."""
    return files_from_table(read_table(spark, tables_dir, "station_status_files"))
