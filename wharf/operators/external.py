"""External tables: delimited files queried in place as a typed table.

Columns are expressions over each line's positional fields and over the
file's path relative to the stage root; nothing is copied. A value that does
not convert, or a string longer than its declared length, reads as NULL.

Path columns (e.g. a date encoded in ``YYYY/MM/DD`` folders) act as
partitions: equality filters on them are turned into a predicate on the file
path, plus a literal path prefix where one can be derived, which is applied
to the stage before any line is parsed. For a stage over real files that
predicate is evaluated against file metadata, so non-matching files are
never opened; for a stage over a table of lines the prefix becomes a pushed
``StringStartsWith`` filter on the scan.

The set of files an external table sees is fixed when it is refreshed.
Files that arrive later stay invisible until the next :meth:`refresh`. A source
that cannot change, such as a table of staged lines, needs no record of its
files: its lines are read in one scan, without a join.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions import text
from wharf.operators.enrich import filter_by_keys
from wharf.operators.loading import converter
from wharf.sources.stage import list_objects, stage_from_files


@dataclass(frozen=True)
class LinesSource:
    """Where an external table's lines come from.

    ``lines(predicate)`` returns stage lines, applying the optional predicate
    over ``file_name`` as early as the storage allows; ``listing()`` returns
    one row per file (``file_name``) without reading file contents when the
    storage can list them. ``fixed`` says that both stay the same for good and
    that every file has a line.
    """

    lines: Callable[[Column | None], DataFrame]
    listing: Callable[[], DataFrame]
    fixed: bool = False


def lines_from_table(stage: DataFrame) -> LinesSource:
    """Lines source over a stage DataFrame (e.g. a table of staged lines)."""
    return LinesSource(
        lines=lambda predicate: stage if predicate is None else stage.where(predicate),
        listing=lambda: stage.select("file_name").distinct(),
        fixed=True,
    )


def lines_from_files(spark: SparkSession, root: str) -> LinesSource:
    """Lines source over the files under ``root``: path predicates prune
    files from metadata before any is opened, and the listing reads only
    file metadata."""
    return LinesSource(
        lines=lambda predicate: stage_from_files(spark, root, where=predicate),
        listing=lambda: list_objects(spark, root).select("file_name"),
    )


@dataclass(frozen=True)
class FieldColumn:
    """A column read from 1-based field ``position`` of each line."""

    name: str
    position: int
    data_type: T.DataType
    max_chars: int | None = None


@dataclass(frozen=True)
class PathColumn:
    """A column read from characters ``start`` .. ``start+length-1`` of the
    relative file path: a date in ``date_format`` or a whole number."""

    name: str
    start: int
    length: int
    data_type: T.DataType
    date_format: str = "yyyy/MM/dd"

    def expr(self, path: Column) -> Column:
        raw = F.substring(path, self.start, self.length)
        if isinstance(self.data_type, T.DateType):
            return F.try_to_date(raw, self.date_format)
        return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast(self.data_type))


@dataclass
class ExternalTable:
    """Typed view over staged delimited files, refreshed on request.

    ``source`` gives the stage's current lines and file listing (see
    :func:`lines_from_table` and :func:`lines_from_files`). ``order`` lists all column names in
    output order (field and path columns interleaved as declared).
    """

    spark: SparkSession
    source: LinesSource
    fields: list[FieldColumn]
    path_columns: list[PathColumn]
    order: list[str]
    index_root: str
    _index_path: str | None = field(default=None, init=False)

    def add_path_column(self, column: PathColumn, after: str | None = None) -> None:
        """Add a column computed from the path; no data is read or rewritten."""
        self.path_columns.append(column)
        position = self.order.index(after) + 1 if after else len(self.order)
        self.order.insert(position, column.name)

    def refresh(self) -> DataFrame:
        """Record the files present now; later reads see exactly these."""
        if self.source.fixed:
            return self.files()
        path = f"{self.index_root}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        self.source.listing().write.mode("overwrite").parquet(path)
        self._index_path = path
        return self.files()

    def files(self) -> DataFrame:
        """The file index from the last refresh: one row per file_name."""
        if self.source.fixed:
            return self.source.listing()
        if self._index_path is None:
            raise RuntimeError("external table has not been refreshed yet")
        return self.spark.read.parquet(self._index_path)

    def partition_filter(self, **values) -> Column:
        """Predicate on ``file_name`` for equality on path columns. It is evaluated on
        file metadata, whatever the path looks like around those columns."""
        by_name = {c.name: c for c in self.path_columns}
        predicate = F.lit(True)
        for name, value in values.items():
            predicate = predicate & (by_name[name].expr(F.col("file_name")) == F.lit(value))
        return predicate

    def lines(self, **partition_values) -> DataFrame:
        """The untyped lines of the files seen; equality filters on path columns prune files."""
        predicate = self.partition_filter(**partition_values) if partition_values else None
        if self.source.fixed:
            return self.source.lines(predicate)
        files = self.files().select("file_name")
        files = files if predicate is None else files.where(predicate)
        return filter_by_keys(self.source.lines(predicate), files, "file_name", keep=True)

    def typed(self, lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
        """Lines turned into the table's columns, after the columns of ``lines`` to ``keep``."""
        values = text.csv_values(F.col("line"))
        exprs: dict[str, Column] = {}
        for f in self.fields:
            raw = text.field(F.col("_values"), f.position)
            value = converter(f.data_type)(raw)
            if f.max_chars is not None:
                value = text.bounded_or_null(value, f.max_chars)
            exprs[f.name] = value.cast(f.data_type)
        for c in self.path_columns:
            exprs[c.name] = c.expr(F.col("file_name")).cast(c.data_type)
        return lines.withColumn("_values", values).select(*keep, *[exprs[name].alias(name) for name in self.order])

    def read(self, **partition_values) -> DataFrame:
        """The table's rows; equality filters on path columns prune files."""
        return self.typed(self.lines(**partition_values)).select(self.order)

    def read_with_lineage(self, **partition_values) -> DataFrame:
        return self.typed(self.lines(**partition_values))

    def file_line_counts(self) -> DataFrame:
        """Each indexed file with its number of lines (0 for an empty file)."""
        counts = self.lines().groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
        if self.source.fixed:
            return counts
        return self.files().join(counts, "file_name", "left").select(
            "file_name", F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines")
        )

    def violations(self) -> DataFrame:
        """Every non-empty field that does not fit its column, and every line
        whose field count is wrong: file_name, line_no, column_name, raw_value."""
        lines = self.lines().withColumn("_values", text.csv_values(F.col("line")))
        expected = len(self.fields)
        checks = []
        for f in self.fields:
            raw = text.field(F.col("_values"), f.position)
            value = converter(f.data_type)(raw)
            if f.max_chars is not None:
                value = text.bounded_or_null(value, f.max_chars)
            checks.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    raw.alias("raw_value"),
                    (raw.isNotNull() & value.isNull()).alias("bad"),
                )
            )
        ragged = F.array(F.struct(F.lit("*").alias("column_name"), F.col("line").alias("raw_value"), F.lit(True).alias("bad")))
        found = F.when(F.size("_values") != expected, ragged).otherwise(F.filter(F.array(*checks), lambda s: s["bad"]))
        return lines.select("file_name", "line_no", F.inline(found)).select(
            "file_name", "line_no", "column_name", "raw_value"
        )
