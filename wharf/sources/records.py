"""Stages of whole files, whose records may run over several lines.

A quoted CSV field can hold line breaks, so where a record ends depends on every
quote before it: such a file is read whole and split by one pass over its text.
The records then form a stage like any other, with the record's number in
``line_no`` and its text in ``line``, and load with the same parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.loading import Parser
from wharf.sources.stage import qualified_root, relative_path, stage_from_table, utc_wall_clock

# One record and the line break that ends it. Quotes pair up from the start of the
# record; after one that is never closed, the record takes the rest of the file.
# A carriage return ends a record only together with a line feed. The look-ahead
# keeps a line break at the very end from starting one more record.
_RECORD = r'(?!\z)((?:[^"\r\n]++|\r(?!\n)|"[^"]*+(?:"|\z))*+)(?:\r?\n|\z)'


def files_from_storage(spark: SparkSession, root: str) -> DataFrame:
    """Every text file under ``root`` as one stage row, its text in ``line``. A file
    must fit in a task's memory; compressed ones are decoded by extension."""
    scan = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(root)
    return scan.select(
        relative_path(F.col("_metadata.file_path"), qualified_root(spark, root)).alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("staged_at"),
    )


def files_from_table(files: DataFrame, file_col: str = "file_path", content_col: str = "content") -> DataFrame:
    """The same stage from a table with one whole file in each row."""
    return stage_from_table(files.withColumn("_one", F.lit(1)), file_col, "_one", content_col)


def csv_records(files: DataFrame) -> DataFrame:
    """The stage ``files`` with one row for each CSV record instead of each file."""
    records = F.regexp_extract_all("line", F.lit(_RECORD), F.lit(1))
    numbered = files.select("file_name", "staged_at", F.posexplode(records).alias("_at", "line"))
    return numbered.select("file_name", (F.col("_at") + 1).cast("bigint").alias("line_no"), "line", "staged_at")


def is_unclosed(record: Column) -> Column:
    """Whether a quote in ``record`` is never closed."""
    return (F.length(record) - F.length(F.replace(record, F.lit('"'), F.lit("")))) % 2 == 1


def record_parser(parser: Parser) -> Parser:
    """``parser`` for records of :func:`csv_records`; refuses those cut off inside quotes."""

    def parse(records: DataFrame) -> DataFrame:
        cut_off = F.when(is_unclosed(F.col("line")), "a quote is never closed")
        return parser(records).withColumn("_reason", F.coalesce(cut_off, "_reason"))

    return parse
