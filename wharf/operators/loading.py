"""Bulk loading of staged files into typed tables (COPY INTO).

A load reads the lines of a stage, turns each into a typed row or a
rejection with a reason, and commits in one pass:

* valid rows are appended to the target (with ``_source_file`` lineage),
* rejected lines go to the target's quarantine with file and line number,
* one load record per file (status, lines parsed, loaded, rejected) is kept,
  so a rerun skips files already loaded unless ``force`` is set.

All three come out of a single scan: parsed lines are written once, without
a sort or partitioning step, and one commit makes them visible.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions import documents, text
from wharf.functions.time import to_local
from wharf.operators.enrich import filter_by_keys
from wharf.operators.layout import spread
from wharf.operators.tables import LOAD_SCHEMA, REJECT_REASON, Table
from wharf.sources.stage import list_objects, stage_from_paths

# A parser maps stage lines (file_name, line_no, line, staged_at) to the same
# rows plus the target's typed columns and ``_reason`` (NULL when valid).
Parser = Callable[[DataFrame], DataFrame]


def converter(data_type: T.DataType) -> Callable[[Column], Column]:
    """Strict text-to-type conversion for one column type (NULL = does not convert)."""
    if isinstance(data_type, T.LongType | T.IntegerType):
        return text.integer_or_null
    if isinstance(data_type, T.DoubleType | T.FloatType):
        return text.double_or_null
    if isinstance(data_type, T.TimestampNTZType):
        return text.timestamp_or_null
    if isinstance(data_type, T.DateType):
        return text.date_or_null
    if isinstance(data_type, T.DecimalType):
        p, s = data_type.precision, data_type.scale
        return lambda c: text.decimal_or_null(c, p, s)
    if isinstance(data_type, T.StringType):
        return lambda c: c
    raise ValueError(f"no text conversion for {data_type}")


def type_label(data_type: T.DataType) -> str:
    """The SQL name of a Spark type, used in reject reasons."""
    return data_type.simpleString()


def typed_fields(
    lines: DataFrame, schema: T.StructType, max_chars: dict[str, int] | None = None
) -> DataFrame:
    """Split each CSV line and convert field i to schema column i.

    Adds the typed columns, ``_n_fields`` and ``_bad_<col>`` flags (a non-NULL
    field that does not convert or is too long). Values that fail are NULL.
    """
    max_chars = max_chars or {}
    values = text.csv_values(F.col("line"))
    staged = lines.withColumn("_values", values).withColumn("_n_fields", F.size("_values"))
    cols = []
    flags = []
    for i, f in enumerate(schema.fields, start=1):
        raw = text.field(F.col("_values"), i)
        typed = converter(f.dataType)(raw)
        if f.name in max_chars:
            typed = text.bounded_or_null(typed, max_chars[f.name])
        cols.append(typed.cast(f.dataType).alias(f.name))
        flags.append((raw.isNotNull() & typed.isNull()).alias(f"_bad_{f.name}"))
    return staged.select(*lines.columns, "_n_fields", "_values", *cols, *flags)


def csv_parser(schema: T.StructType, max_chars: dict[str, int] | None = None) -> Parser:
    """Positional CSV records: exactly one field per column, each converting."""
    expected = len(schema.fields)

    def parse(lines: DataFrame) -> DataFrame:
        typed = typed_fields(spread(lines), schema, max_chars)
        reason = F.when(
            F.col("_n_fields") != expected,
            F.concat(F.lit(f"expected {expected} fields, found "), F.col("_n_fields").cast("string")),
        )
        for f in schema.fields:
            reason = reason.when(
                F.col(f"_bad_{f.name}"),
                F.lit(f"field {schema.fieldNames().index(f.name) + 1} ({f.name}) is not a valid {type_label(f.dataType)}"),
            )
        return typed.select(*lines.columns, *schema.fieldNames(), reason.alias("_reason"))

    return parse


def json_parser(document_column: str = "v", derived: dict[str, Column] | None = None) -> Parser:
    """One strict JSON document per line, kept as a variant column.

    ``derived`` maps extra column names to expressions over the document
    column (a load-time transform, e.g. a converted timestamp).
    """
    derived = derived or {}

    def parse(lines: DataFrame) -> DataFrame:
        doc = documents.parse_strict(F.col("line"))
        out = spread(lines).withColumn(document_column, doc)
        extra = [expr.alias(name) for name, expr in derived.items()]
        return out.select(
            *lines.columns,
            F.col(document_column),
            *extra,
            F.when(F.col(document_column).isNull(), documents.refusal(F.col("line"))).alias("_reason"),
        )

    return parse


def positional_parser(columns: list[str], positions: list[int], width: int | None = None) -> Parser:
    """Chosen CSV field positions as text columns (no type conversion).

    With ``width`` set, a line must have exactly that many fields; otherwise
    any line is accepted and missing positions are NULL.
    """

    def parse(lines: DataFrame) -> DataFrame:
        values = text.csv_values(F.col("line"))
        n = F.size(values)
        picked = [text.field(values, p).alias(c) for c, p in zip(columns, positions)]
        reason = F.lit(None).cast("string")
        if width is not None:
            reason = F.when(n != width, F.concat(F.lit(f"expected {width} fields, found "), n.cast("string")))
        return lines.select(*lines.columns, *picked, reason.alias("_reason"))

    return parse


def weather_time_transform(document_column: str = "v", zone: str = "America/New_York") -> dict[str, Column]:
    """Load-time column ``t``: the document's UTC ``time`` on the given zone's wall clock."""
    return {"t": to_local(documents.document_time_utc(F.col(document_column), "$.time"), "UTC", zone)}


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the lines that parse (``_reason`` NULL).

    Written as a generator rather than a filter: a filter on ``_reason``
    would be pushed below the projection that parses each line and make
    Spark parse every line twice; a generator keeps one parse per line.
    """
    kept = F.when(F.col("_reason").isNull(), F.array(F.struct(*[F.col(f"`{c}`") for c in columns])))
    return parsed.select(F.inline(kept))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, reason for every line the parser refuses; a generator,
    like :func:`valid_rows`, so that each line is parsed once."""
    refused = F.struct("file_name", "line_no", F.col("_reason").alias("reason"))
    return parsed.select(F.inline(F.when(F.col("_reason").isNotNull(), F.array(refused))))


def file_report(parsed: DataFrame) -> DataFrame:
    """Per-file outcome of a load: status, rows_parsed, rows_loaded, errors_seen."""
    agg = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(F.col("_reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("_reason").isNotNull()).alias("errors_seen"),
    )
    return agg.select(
        "file_name",
        F.when(F.col("errors_seen") == 0, "LOADED")
        .when(F.col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
        .alias("status"),
        "rows_parsed",
        "rows_loaded",
        "errors_seen",
    )


def pending_lines(stage: DataFrame, target: Table, force: bool = False) -> DataFrame:
    """Stage lines of files not yet recorded as loaded into ``target`` (all with ``force``).

    The loaded-file set is metadata, one row per file, so Spark broadcasts it
    as long as it is small.
    """
    if force or not target.loads_paths():
        return stage
    return filter_by_keys(stage, target.loads(), "file_name", keep=False)


@dataclass
class LoadResult:
    """Where one load's outputs were committed."""

    data_path: str
    rejects_path: str
    loads_path: str
    report: DataFrame


def copy_into(
    target: Table,
    stage: DataFrame,
    parser: Parser,
    force: bool = False,
    token: str | None = None,
) -> LoadResult:
    """Load the stage's not-yet-loaded files into ``target`` (COPY INTO).

    The parser's typed columns are matched to the target by position. One
    scan writes every parsed line once, unsorted and unpartitioned: loaded
    lines with their typed columns, rejected lines with file, line number,
    text and reason (see :mod:`wharf.operators.tables`). That one segment is
    both the new data and the new quarantine. The per-file report then reads
    only the file name and reason columns of what was written.
    """
    lines = pending_lines(stage, target, force)
    parsed = parser(lines)
    width = len(target.schema.fields)
    value_cols = [c for c in parsed.columns if c not in lines.columns and c != "_reason"][:width]
    ok = F.col("_reason").isNull()
    lineage = [F.col("file_name").alias(name) for name in target.lineage]
    written_rows = parsed.select(
        *[F.when(ok, F.col(f"`{c}`")).cast(f.dataType).alias(f.name) for c, f in zip(value_cols, target.schema.fields)],
        *lineage,
        F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"),
        F.when(~ok, F.col("line")).alias("_line"),
        F.col("_reason").alias(REJECT_REASON),
    )
    base = f"{target.root}/loads/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    segment = f"{base}/lines"
    written_rows.write.mode("overwrite").parquet(segment)
    spark = target.spark

    outcomes = spark.read.schema(f"_file_name string, {REJECT_REASON} string").parquet(segment).select(
        F.col("_file_name").alias("file_name"), F.col(REJECT_REASON).alias("_reason")
    )
    loads_path = f"{base}/files"
    file_report(outcomes).write.mode("overwrite").parquet(loads_path)

    target.commit("load", data_path=segment, rejects_path=segment, loads_path=loads_path, token=token)
    return LoadResult(segment, segment, loads_path, spark.read.schema(LOAD_SCHEMA).parquet(loads_path))


def copy_files_into(
    target: Table,
    root: str,
    parser: Parser,
    pattern: str | None = None,
    prefix: str | None = None,
    force: bool = False,
) -> LoadResult:
    """Load the not-yet-loaded files under ``root`` into ``target``.

    Which files to load is decided from the file listing (metadata only):
    listed names matching ``prefix``/``pattern`` minus those recorded as
    loaded. Only those files are then opened, so a rerun over a large,
    mostly loaded location reads nothing it does not load. The names of the
    files to read are metadata and go to the file source as paths.
    """
    spark = target.spark
    listing = list_objects(spark, root).select("file_name")
    if prefix:
        listing = listing.where(F.col("file_name").startswith(prefix))
    if pattern is not None:
        listing = listing.where(F.col("file_name").rlike("^(?:" + pattern + ")$"))
    if not force and target.loads_paths():
        listing = filter_by_keys(listing, target.loads(), "file_name", keep=False)
    names = [r.file_name for r in listing.collect()]
    return copy_into(target, stage_from_paths(spark, root, names), parser, force=True)
