"""Binary files of any format, written and read by Spark in any file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, path: str, end: str = "\n") -> None:
    """Write each value of the one binary column of ``contents`` to a file of its
    own. Spark's text writer adds ``end`` to each, so the format must allow it."""
    value = F.col(contents.columns[0]).cast("string").alias("value")  # keeps the bytes as they are
    contents.select(value).write.option("maxRecordsPerFile", 1).option("lineSep", end).text(path)


def read_files(spark: SparkSession, path: str, names: str = "part-*") -> DataFrame:
    """``path`` and ``content`` of each file whose name has the form ``names``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", names).load(path).select("path", "content")
