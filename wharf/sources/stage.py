"""Stages: named file locations seen as lines of text.

A stage is a DataFrame with one row per line of every staged file::

    file_name string      path relative to the stage root
    line_no   bigint      1-based line number within the file
    line      string      the decompressed text of the line
    staged_at timestamp_ntz  when the file arrived (NULL if unknown)

It can come from real files under a Hadoop-compatible URI
(:func:`stage_from_files`, compressed files decoded by extension) or from a
table that already holds staged lines (:func:`stage_from_table`). Loaders,
external tables and pipes all work on this one shape, so their parsing and
validation are the same Column expressions whatever the storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STAGE_COLUMNS = ("file_name", "line_no", "line", "staged_at")
MAX_BROADCAST_SPLITS = 1_000_000


def stage_from_table(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    staged_at_col: str | None = None,
) -> DataFrame:
    """A stage over a table of staged lines, renamed to the stage columns."""
    staged = F.col(staged_at_col).cast("timestamp_ntz") if staged_at_col else F.lit(None).cast("timestamp_ntz")
    return lines.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).cast("bigint").alias("line_no"),
        F.col(line_col).alias("line"),
        staged.alias("staged_at"),
    )


def qualified_root(spark: SparkSession, root: str) -> str:
    """The fully qualified URI of a root directory, as Spark spells file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def relative_path(path_col, root_uri: str):
    """A file URI column made relative to a qualified root URI."""
    return F.substring(path_col, len(root_uri) + 2, 1 << 30)


def stage_from_files(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    numbered: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """A stage over the text files under ``root`` (recursively).

    ``pattern`` is a regular expression matched against the whole relative
    path, and ``where`` any predicate over ``file_name``; both are evaluated
    against file metadata, so files that do not match are never opened. Line
    numbers come from each file split's first row id and the line counts of
    the splits before it, so no shuffle of the lines themselves is needed
    beyond a join with one row per split. With ``numbered=False`` line_no is
    NULL and that step is skipped.
    """
    root_uri = qualified_root(spark, root)
    raw = scan_columns(spark.read.format("text").option("recursiveFileLookup", "true").load(root), root_uri)
    if pattern is not None:
        raw = raw.where(F.col("file_name").rlike(_anchored(pattern)))
    if where is not None:
        raw = raw.where(where)
    if not numbered:
        staged = utc_wall_clock(F.col("_mtime")).alias("staged_at")
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line", staged)
    return as_stage(raw)


def stage_from_paths(spark: SparkSession, root: str, relative_names: list[str]) -> DataFrame:
    """A stage over just the named files under ``root`` (names relative to it).

    Used once the files to read are known from a listing, so that no other
    file is opened and no line has to be filtered out afterwards.
    """
    root_uri = qualified_root(spark, root)
    if not relative_names:
        return stage_from_table(
            spark.createDataFrame([], "file_name string, line_no bigint, line string"),
        )
    paths = [f"{root_uri}/{name}" for name in relative_names]
    return as_stage(scan_columns(spark.read.format("text").load(paths), root_uri))


def utc_wall_clock(instant):
    """UTC wall-clock timestamp_ntz of a zoned timestamp, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def scan_columns(reader_df: DataFrame, root_uri: str) -> DataFrame:
    """Lines from a text-source DataFrame with the file columns a stage needs."""
    return reader_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    ).withColumn("file_name", relative_path(F.col("_path"), root_uri))


def as_stage(scanned: DataFrame) -> DataFrame:
    """Stage lines (with line numbers) from :func:`scan_columns` output."""
    return number_lines(scanned).select(
        "file_name", "line_no", "line", utc_wall_clock(F.col("_mtime")).alias("staged_at")
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Add 1-based line_no per file to lines read by the text source.

    Expects ``_path`` and ``_block`` (file split start) columns straight from
    the scan. Within a split, rows keep file order and consecutive row ids;
    the splits of a file are ordered by their start offset. The per-split
    table (one row per split) is broadcast when it has at most
    ``MAX_BROADCAST_SPLITS`` rows, so the lines themselves are not shuffled.
    """
    with_seq = raw.withColumn("_seq", F.monotonically_increasing_id())
    splits = with_seq.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    splits = F.broadcast(splits) if splits.limit(MAX_BROADCAST_SPLITS + 1).count() <= MAX_BROADCAST_SPLITS else splits
    return with_seq.join(splits, ["_path", "_block"]).withColumn(
        "line_no", F.col("_seq") - F.col("_first") + F.col("_before") + F.lit(1)
    )


def _anchored(pattern: str) -> str:
    return "^(?:" + pattern + ")$"


def select_files(stage: DataFrame, pattern: str | None = None, prefix: str | None = None) -> DataFrame:
    """Lines of the files whose relative path starts with ``prefix`` and
    matches ``pattern`` (a regular expression anchored at both ends)."""
    out = stage
    if prefix:
        out = out.where(F.col("file_name").startswith(prefix))
    if pattern is not None:
        out = out.where(F.col("file_name").rlike(_anchored(pattern)))
    return out


def list_stage(stage: DataFrame) -> DataFrame:
    """One row per staged file: file_name, n_lines, staged_at (latest arrival)."""
    return stage.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("staged_at").alias("staged_at")
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """The files under ``root`` with size and modification time, never
    reading their content: relative file_name, length, modified."""
    root_uri = qualified_root(spark, root)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            relative_path(F.col("path"), root_uri).alias("file_name"),
            F.col("length"),
            utc_wall_clock(F.col("modificationTime")).alias("modified"),
        )
    )
