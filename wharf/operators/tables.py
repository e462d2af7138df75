"""Typed tables stored as Parquet segments under one root directory.

Each write adds a new segment directory and then one record to the table's
commit log (``<root>/_log``, see :mod:`wharf.operators.commitlog`); a
segment becomes visible only through that record, so a failed job leaves
nothing half-visible and a replayed one (same token) is ignored. Nothing is rewritten in place: truncation commits a marker after
which earlier segments are no longer read, and the files of a truncated
segment are left where they are. Loaded-file records and quarantined lines
are segments of the same commit, so they can never disagree with the data.

Only the commit log is read on the driver (one small record per write);
data is always read and written by the executors.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.text import timestamp_or_null
from wharf.operators.commitlog import CommitLog

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("rejects_path", T.StringType()),
        T.StructField("loads_path", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_parsed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("errors_seen", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# A load writes every parsed line once, valid or not, into one segment. The
# stored columns below sit beside the table's own; a rejected line has a
# reason and NULL table columns, a loaded line a NULL reason. Data readers
# keep rows without a reason, the quarantine rows with one, and Parquet
# statistics let each skip row groups that hold none of its rows. Segments
# from plain appends lack these columns, which then read as NULL.
REJECT_REASON = "_reject_reason"
STORED_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("_file_name", T.StringType()),
        T.StructField("_line_no", T.LongType()),
        T.StructField("_line", T.StringType()),
        T.StructField(REJECT_REASON, T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a DataFrame to a schema by column position, casting each column.

    Raises when the column counts differ. Casts follow ANSI rules, so a value
    that does not fit its declared type fails the write.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    return df.select(
        [F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def enforce_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Fail the job when a string is longer than its declared length."""
    out = df
    for name, limit in limits.items():
        out = out.withColumn(
            name,
            F.when(
                F.length(F.col(name)) > limit,
                F.raise_error(F.concat(F.lit(f"value too long for {name} (max {limit}): "), F.col(name))),
            ).otherwise(F.col(name)),
        )
    return out


@dataclass
class Table:
    """A typed table under ``root`` with schema ``schema``.

    ``lineage`` names extra stored columns (such as ``_source_file``) that
    :meth:`read` leaves out and :meth:`read_stored` keeps. ``max_chars``
    declares string lengths; a write with a longer value fails.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    lineage: tuple[str, ...] = ()
    max_chars: dict[str, int] | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _new_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def log(self) -> list:
        """Commit records in order, replays of one token kept once."""
        seen: set[str] = set()
        out = []
        for record in CommitLog(self.spark, self._log_path).records():
            row = SimpleNamespace(**{f.name: record.get(f.name) for f in LOG_SCHEMA.fields})
            if row.token in seen:
                continue
            seen.add(row.token)
            out.append(row)
        return out

    def commit(
        self,
        kind: str,
        data_path: str | None = None,
        rejects_path: str | None = None,
        loads_path: str | None = None,
        token: str | None = None,
    ) -> None:
        """Append one commit record; it is the single point where a write becomes visible."""
        CommitLog(self.spark, self._log_path).append(
            {
                "kind": kind,
                "data_path": data_path,
                "rejects_path": rejects_path,
                "loads_path": loads_path,
                "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
                "token": token or uuid.uuid4().hex,
            }
        )

    def _live(self, column: str) -> list[str]:
        paths: list[str] = []
        for row in self.log():
            if row.kind in ("truncate", "replace") and column == "data_path":
                paths = [row.data_path] if row.kind == "replace" else []
                continue
            value = getattr(row, column)
            if value:
                paths.append(value)
        return paths

    def _all(self, column: str) -> list[str]:
        return [getattr(r, column) for r in self.log() if getattr(r, column)]

    def stored_schema(self) -> T.StructType:
        extra = [T.StructField(name, T.StringType()) for name in self.lineage]
        return T.StructType(list(self.schema.fields) + extra)

    def read_paths(self, paths: list[str]) -> DataFrame:
        """The table rows (with lineage) stored in the given segments."""
        schema = self.stored_schema()
        if not paths:
            return self.spark.createDataFrame([], schema)
        with_reason = T.StructType(list(schema.fields) + [T.StructField(REJECT_REASON, T.StringType())])
        rows = self.spark.read.schema(with_reason).parquet(*paths)
        return rows.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)

    def read_stored(self) -> DataFrame:
        """Current rows with their lineage columns."""
        return self.read_paths(self._live("data_path"))

    def read(self) -> DataFrame:
        """Current rows in declared column order."""
        return self.read_stored().select([f.name for f in self.schema.fields])

    def read_loaded(self) -> DataFrame:
        """Current rows with ``_file_name`` and ``_line_no``, where each was loaded from."""
        paths, source = self._live("data_path"), STORED_REJECT_SCHEMA.fields
        schema = T.StructType([*source, *self.schema.fields])
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.where(F.col(REJECT_REASON).isNull()).drop("_line", REJECT_REASON)

    def loads_paths(self) -> list[str]:
        return self._all("loads_path")

    def loads(self) -> DataFrame:
        """Every file-load record, including those from before a truncation."""
        paths = self._all("loads_path")
        if not paths:
            return self.spark.createDataFrame([], LOAD_SCHEMA)
        return self.spark.read.schema(LOAD_SCHEMA).parquet(*paths)

    def rejects(self) -> DataFrame:
        """Every quarantined line of every load: file_name, line_no, line, reason."""
        paths = self._all("rejects_path")
        if not paths:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        stored = self.spark.read.schema(STORED_REJECT_SCHEMA).parquet(*paths)
        return stored.where(F.col(REJECT_REASON).isNotNull()).select(
            *[F.col(s.name).alias(r.name) for s, r in zip(STORED_REJECT_SCHEMA.fields, REJECT_SCHEMA.fields)]
        )

    def append(self, df: DataFrame, token: str | None = None, path: str | None = None) -> str:
        """Append rows matched to the schema by position; returns the segment path.

        Columns beyond the schema's fill the lineage columns in order. With
        ``path`` given, the segment is written there (overwriting a partial
        earlier attempt) and committed once under ``token``.
        """
        width = len(self.schema.fields)
        rows = enforce_lengths(conform(df.select(df.columns[:width]), self.schema), self.max_chars or {})
        extra = df.columns[width:]
        for i, name in enumerate(self.lineage):
            source = F.col(f"`{extra[i]}`") if i < len(extra) else F.lit(None)
            rows = rows.withColumn(name, source.cast("string"))
        path = path or self._new_dir("segments")
        rows.write.mode("overwrite").parquet(path)
        self.commit("append", data_path=path, token=token)
        return path

    def insert_columns(self, df: DataFrame, columns: list[str]) -> str:
        """Append rows that fill only the named columns; the others are NULL."""
        if len(df.columns) != len(columns):
            raise ValueError("one source column is needed per target column")
        by_name = dict(zip(columns, df.columns))
        full = df.select(
            [
                (F.col(f"`{by_name[f.name]}`") if f.name in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.schema.fields
            ]
        )
        return self.append(full)

    def truncate(self) -> None:
        """Remove all rows; the schema, load records and quarantine stay."""
        self.commit("truncate")

    def delete_where(self, predicate) -> str:
        """Remove the rows where ``predicate`` is true; rows where it is false
        or NULL stay. The kept rows are written as one new segment that
        replaces the current ones in a single commit (never over the files
        being read)."""
        kept = self.read_stored().where(~F.coalesce(predicate, F.lit(False)))
        path = self._new_dir("segments")
        kept.write.mode("overwrite").parquet(path)
        self.commit("replace", data_path=path)
        return path

    def insert_values(self, columns: list[str], rows: list[tuple]) -> str:
        """Append literal rows to the named columns (others NULL), converting
        each value to its column's type; one that does not convert fails the insert."""
        types = {f.name: f.dataType for f in self.schema.fields}
        texts = [tuple(None if v is None else str(v) for v in row) for row in rows]
        given = self.spark.createDataFrame(texts, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        return self.insert_columns(given.select([literal(F.col(f"`{c}`"), types[c]).alias(c) for c in columns]), columns)

    def name_view(self, name: str) -> None:
        """Let SQL and stored views read the current rows as ``name``; call it again after a change."""
        self.read().createOrReplaceTempView(name)


def literal(text: Column, data_type: T.DataType) -> Column:
    """A written value as ``data_type``; fractions round half away from zero in
    integer columns, and hour 24 is midnight of the next day."""
    if isinstance(data_type, T.IntegralType):
        value = F.round(text.try_cast("decimal(38,10)"), 0).try_cast(data_type)
    elif isinstance(data_type, T.TimestampNTZType):
        value = F.coalesce(timestamp_or_null(text), text.try_cast(data_type))
    else:
        value = text.try_cast(data_type)
    refused = F.raise_error(F.concat(F.lit(f"not a valid {data_type.simpleString()}: "), text)).cast(data_type)
    return F.when(text.isNotNull() & value.isNull(), refused).otherwise(value)


def create_table(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    lineage: tuple[str, ...] = (),
    max_chars: dict[str, int] | None = None,
) -> Table:
    """Create (or open) the table at ``root``; an empty table reads as no rows."""
    table = Table(spark, root, schema, lineage, max_chars)
    if not table.log():
        table.commit("create")
    return table


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Row count of each named table, as a double, one row per name given.

    Names are looked up case-insensitively among ``tables`` (values, never
    pasted into query text); an unknown name raises before any job runs.
    """
    by_lower = {k.lower(): v for k, v in tables.items()}
    parts = []
    for name in names:
        if name.lower() not in by_lower:
            raise KeyError(f"table does not exist: {name}")
        parts.append(
            by_lower[name.lower()]
            .agg(F.count(F.lit(1)).cast("double").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
