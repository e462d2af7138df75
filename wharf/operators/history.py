"""Row history: read, clone and restore earlier states of a table.

Every row of a history table carries ``_valid_from`` and ``_valid_to``
(NULL while the row is current), as in a type-2 slowly changing dimension.
No row key is needed, so repeated rows survive every operation.

A table's state is a manifest: the list of Parquet files holding its row
versions. A change (delete, restore, purge) first finds the files that hold
a row it touches, reading only the columns of its condition plus the file
path; it then rewrites just those files with one map-only projection into a
new folder, and the new manifest keeps every other file as it was. A small
delete in a huge table therefore rewrites a few files, not the table, and
no file that is being read is ever overwritten. Reads at a time, or just
before a named change, are filters over the current manifest's files.

A :class:`Database` keeps a small metadata log (one row per operation) that
maps table names to storage, records drops, swaps, operation times and
retention settings. The log is the only thing read on the driver; the
clock is always an argument, and a table's operation times must strictly
increase.

Reads older than a table's retention period fail rather than return part
of the table; a table's own setting overrides the database default.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from functools import reduce

from wharf.functions.time import wall_clock
from wharf.operators.commitlog import CommitLog, Files
from wharf.operators.layout import spread

VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"

META_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("table_id", T.StringType()),
        T.StructField("op_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("days", T.LongType()),
        T.StructField("other", T.StringType()),
    ]
)


class HistoryError(RuntimeError):
    """A read or change that the history cannot answer (unknown, dropped, too old)."""


@dataclass
class _TableState:
    table_id: str
    created_at: dt.datetime
    ops: list  # (op_id, at, kind, path)
    retention_days: int | None
    purged_before: dt.datetime | None


class Database:
    """Named history tables under ``root`` with a default retention in days."""

    def __init__(self, spark: SparkSession, root: str, default_retention_days: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: list | None = None
        if not self._log_rows():
            self._write("database", dt.datetime(1970, 1, 1), days=default_retention_days)

    # -- metadata log -------------------------------------------------------
    @staticmethod
    def _row(record: dict) -> SimpleNamespace:
        values = {f.name: record.get(f.name) for f in META_SCHEMA.fields}
        values["at"] = dt.datetime.fromisoformat(values["at"])
        return SimpleNamespace(**values)

    def _log_rows(self) -> list:
        """Metadata records in order; read once, then kept up to date by this
        handle's own writes (a database has one writer at a time)."""
        if self._rows is None:
            self._rows = [self._row(r) for r in CommitLog(self.spark, f"{self.root}/_meta").records()]
        return self._rows

    def _write(self, kind: str, at: dt.datetime, **values) -> None:
        rows = self._log_rows()
        table_id = values.get("table_id")
        last_op = max((r.at for r in rows if r.op_id and r.table_id == table_id), default=None)
        if values.get("op_id") and last_op is not None and at <= last_op:
            raise HistoryError(f"operation time {at} is not after the previous one ({last_op})")
        record = {f.name: None for f in META_SCHEMA.fields if f.name != "seq"}
        record.update(kind=kind, at=at.isoformat(), **values)
        written = CommitLog(self.spark, f"{self.root}/_meta").append(record)
        rows.append(self._row(written))

    def _replay(self):
        default_days = 1
        names: dict[str, str] = {}
        dropped: dict[str, list[tuple[str, dt.datetime]]] = {}
        tables: dict[str, _TableState] = {}
        for r in self._log_rows():
            if r.kind == "database":
                default_days = r.days
            elif r.kind == "create":
                tables[r.table_id] = _TableState(r.table_id, r.at, [(r.op_id, r.at, "create", r.path)], None, None)
                names[r.name] = r.table_id
            elif r.kind in ("delete", "restore", "purge", "append"):
                tables[r.table_id].ops.append((r.op_id, r.at, r.kind, r.path))
                if r.kind == "purge":
                    tables[r.table_id].purged_before = dt.datetime.fromisoformat(r.other)
            elif r.kind == "retention":
                tables[r.table_id].retention_days = r.days
            elif r.kind == "drop":
                names.pop(r.name, None)
                dropped.setdefault(r.name, []).append((r.table_id, r.at))
            elif r.kind == "undrop":
                dropped[r.name].pop()
                names[r.name] = r.table_id
            elif r.kind == "swap":
                a, b = r.name, r.other
                names[a], names[b] = names[b], names[a]
        return default_days, names, dropped, tables

    # -- catalog ------------------------------------------------------------
    def default_retention_days(self) -> int:
        return self._replay()[0]

    def set_default_retention(self, days: int, at: dt.datetime) -> None:
        """Retention for tables without a setting of their own."""
        self._write("database", at, days=days)

    def names(self) -> list[str]:
        return sorted(self._replay()[1])

    def table(self, name: str) -> HistoryTable:
        """The live table called ``name``; raises if there is none."""
        _, names, _, _ = self._replay()
        if name not in names:
            raise HistoryError(f"table does not exist: {name}")
        return HistoryTable(self, name, names[name])

    def create_table(self, name: str, rows: DataFrame, at: dt.datetime) -> HistoryTable:
        """Create ``name`` holding ``rows`` (repeats kept) as of ``at``."""
        if name in self._replay()[1]:
            raise HistoryError(f"table already exists: {name}")
        table_id = uuid.uuid4().hex
        op_id = uuid.uuid4().hex
        folder = f"{self.root}/tables/{table_id}/{op_id}"
        versioned = spread(rows).select(
            "*", wall_clock(at).alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO)
        )
        versioned.write.mode("overwrite").parquet(folder)
        files = Files(self.spark)
        manifest = f"{folder}.manifest.json"
        files.write_json(manifest, {"schema": versioned.schema.json(), "files": files.data_files(folder)})
        self._write("create", at, name=name, table_id=table_id, op_id=op_id, path=manifest)
        return HistoryTable(self, name, table_id)

    def drop(self, name: str, at: dt.datetime) -> None:
        """Drop ``name``; its rows stay recoverable for the retention period."""
        table = self.table(name)
        self._write("drop", at, name=name, table_id=table.table_id)

    def undrop(self, name: str, at: dt.datetime) -> HistoryTable:
        """Bring back the most recently dropped table called ``name``."""
        default_days, names, dropped, tables = self._replay()
        if name in names:
            raise HistoryError(f"cannot undrop {name}: a table of that name exists")
        if not dropped.get(name):
            raise HistoryError(f"no dropped table called {name}")
        table_id, dropped_at = dropped[name][-1]
        days = tables[table_id].retention_days or default_days
        if at - dropped_at > dt.timedelta(days=days):
            raise HistoryError(f"{name} was dropped more than {days} days ago")
        self._write("undrop", at, name=name, table_id=table_id)
        return HistoryTable(self, name, table_id)

    def swap(self, a: str, b: str, at: dt.datetime) -> None:
        """Exchange the names of two tables."""
        self.table(a)
        self.table(b)
        self._write("swap", at, name=a, other=b)

    def clone(self, source: str, new_name: str, at: dt.datetime, clock: dt.datetime | None = None,
              before_op: str | None = None, as_of: dt.datetime | None = None) -> HistoryTable:
        """Create ``new_name`` as an independent copy of ``source`` now, just
        before an operation, or at a time."""
        table = self.table(source)
        if before_op is not None:
            rows = table.before(before_op, clock or at)
        elif as_of is not None:
            rows = table.as_of(as_of, clock or at)
        else:
            rows = table.current()
        return self.create_table(new_name, rows, at)

    def restore_by_swap(self, name: str, before_op: str, at: dt.datetime, scratch_name: str) -> HistoryTable:
        """Clone ``name`` as it was before an operation, give the clone the
        name, and drop the replaced table (recoverable for the retention period)."""
        self.clone(name, scratch_name, at, before_op=before_op)
        self.swap(scratch_name, name, at)
        self.drop(scratch_name, at)
        return self.table(name)


class HistoryTable:
    """One named table's rows and history (a handle; state lives in the log)."""

    def __init__(self, db: Database, name: str, table_id: str):
        self.db = db
        self.name = name
        self.table_id = table_id

    def _state(self) -> tuple[_TableState, int]:
        default_days, _, _, tables = self.db._replay()
        return tables[self.table_id], default_days

    def _manifest(self) -> tuple[T.StructType, list[str]]:
        state, _ = self._state()
        document = Files(self.db.spark).read_json(state.ops[-1][3])
        return T.StructType.fromJson(json.loads(document["schema"])), document["files"]

    def _read(self, schema: T.StructType, files: list[str]) -> DataFrame:
        if not files:
            return self.db.spark.createDataFrame([], schema)
        return self.db.spark.read.schema(schema).parquet(*files)

    def snapshot(self) -> DataFrame:
        """All stored row versions, with their validity columns."""
        return self._read(*self._manifest())

    def _data_columns(self, snapshot: DataFrame) -> list[str]:
        return [c for c in snapshot.columns if c not in (VALID_FROM, VALID_TO)]

    def retention_days(self) -> int:
        state, default_days = self._state()
        return state.retention_days if state.retention_days is not None else default_days

    def set_retention(self, days: int, at: dt.datetime) -> None:
        self.db._write("retention", at, table_id=self.table_id, days=days)

    def _check_readable(self, ts: dt.datetime, clock: dt.datetime) -> None:
        state, default_days = self._state()
        days = state.retention_days if state.retention_days is not None else default_days
        horizon = clock - dt.timedelta(days=days)
        if state.purged_before is not None:
            horizon = max(horizon, state.purged_before)
        if ts < horizon:
            raise HistoryError(f"{self.name} has no history before {horizon} (asked for {ts})")
        if ts < state.created_at:
            raise HistoryError(f"{self.name} did not exist at {ts}")

    @staticmethod
    def visible_at(ts) -> Column:
        """Rows visible at ``ts``: a change made exactly at ``ts`` is visible."""
        t = wall_clock(ts)
        return (F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t))

    @staticmethod
    def visible_before(ts) -> Column:
        """Rows visible just before a change made at ``ts``."""
        t = wall_clock(ts)
        return (F.col(VALID_FROM) < t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= t))

    def current(self) -> DataFrame:
        snap = self.snapshot()
        return snap.where(F.col(VALID_TO).isNull()).select(self._data_columns(snap))

    def as_of(self, ts: dt.datetime, clock: dt.datetime) -> DataFrame:
        """The table's rows at ``ts``; fails past retention or before creation."""
        self._check_readable(ts, clock)
        snap = self.snapshot()
        return snap.where(self.visible_at(ts)).select(self._data_columns(snap))

    def at_offset(self, seconds: int, clock: dt.datetime) -> DataFrame:
        """The table's rows ``seconds`` before the clock (pass a negative offset)."""
        return self.as_of(clock + dt.timedelta(seconds=seconds), clock)

    def op_time(self, op_id: str) -> dt.datetime:
        state, _ = self._state()
        for oid, at, _, _ in state.ops:
            if oid == op_id:
                return at
        raise HistoryError(f"unknown operation for {self.name}: {op_id}")

    def before(self, op_id: str, clock: dt.datetime) -> DataFrame:
        """The table's rows just before operation ``op_id`` took effect."""
        at = self.op_time(op_id)
        self._check_readable(at, clock)
        snap = self.snapshot()
        return snap.where(self.visible_before(at)).select(self._data_columns(snap))

    def removed_by(self, op_id: str) -> DataFrame:
        """Rows that operation ``op_id`` removed (closed at its time)."""
        at = self.op_time(op_id)
        snap = self.snapshot()
        t = wall_clock(at)
        return snap.where((F.col(VALID_TO) == t) & (F.col(VALID_FROM) < t)).select(self._data_columns(snap))

    def count_at_and_now(self, ts: dt.datetime, clock: dt.datetime, names=("before", "now")) -> DataFrame:
        """One row: the row count at ``ts`` and the current row count, in one scan."""
        self._check_readable(ts, clock)
        return self.snapshot().agg(
            F.count_if(self.visible_at(ts)).alias(names[0]),
            F.count_if(F.col(VALID_TO).isNull()).alias(names[1]),
        )

    def _change(
        self,
        kind: str,
        at: dt.datetime,
        touched: Column | None = None,
        rewrite=None,
        added: DataFrame | None = None,
        other: str | None = None,
    ) -> str:
        """Commit a change: files holding a row where ``touched`` is true are
        rewritten through ``rewrite``; ``added`` rows go to new files; all
        other files are kept. Returns the operation id."""
        schema, files = self._manifest()
        affected: list[str] = []
        if touched is not None:
            hits = self._read(schema, files).where(touched).select(F.col("_metadata.file_path").alias("f"))
            affected = sorted({r.f for r in hits.distinct().collect()})
        parts = []
        if affected:
            parts.append(rewrite(self._read(schema, affected)))
        if added is not None:
            parts.append(added)
        op_id = uuid.uuid4().hex
        folder = f"{self.db.root}/tables/{self.table_id}/{op_id}"
        store = Files(self.db.spark)
        new_files: list[str] = []
        if parts:
            reduce(DataFrame.unionByName, parts).select(schema.fieldNames()).write.mode("overwrite").parquet(folder)
            new_files = store.data_files(folder)
        gone = set(affected)
        manifest = f"{folder}.manifest.json"
        store.write_json(manifest, {"schema": schema.json(), "files": [f for f in files if f not in gone] + new_files})
        self.db._write(kind, at, table_id=self.table_id, op_id=op_id, path=manifest, other=other)
        return op_id

    def delete(self, predicate: Column, at: dt.datetime) -> str:
        """Close current rows where ``predicate`` is true (NULL keeps the row);
        returns the operation id. Only files holding such rows are rewritten."""
        t = wall_clock(at)
        hit = F.col(VALID_TO).isNull() & F.coalesce(predicate, F.lit(False))
        return self._change(
            "delete", at, hit, lambda rows: rows.withColumn(VALID_TO, F.when(hit, t).otherwise(F.col(VALID_TO)))
        )

    def append(self, rows: DataFrame, at: dt.datetime) -> str:
        """Add rows, current from ``at``, as new files."""
        new = rows.select(
            *self._data_columns(self.snapshot()),
            wall_clock(at).alias(VALID_FROM),
            F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        )
        return self._change("append", at, added=new)

    def restore(self, op_id: str, at: dt.datetime) -> str:
        """Make the rows visible just before ``op_id`` current again.

        Current rows that were not visible then are closed (their files are
        rewritten); rows visible then but closed since come back as fresh
        versions in new files. Restoring twice to the same point leaves the
        same current rows.
        """
        before_at = self.op_time(op_id)
        self._check_readable(before_at, at)
        snap = self.snapshot()
        t = wall_clock(at)
        was_visible = self.visible_before(before_at)
        is_current = F.col(VALID_TO).isNull()
        stale = is_current & ~was_visible
        revived = snap.where(was_visible & ~is_current).select(
            *self._data_columns(snap), t.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO)
        )
        return self._change(
            "restore",
            at,
            stale,
            lambda rows: rows.withColumn(VALID_TO, F.when(stale, t).otherwise(F.col(VALID_TO))),
            added=revived,
        )

    def purge(self, clock: dt.datetime) -> str:
        """Discard row versions closed before the retention horizon (only
        files holding such versions are rewritten); later reads before the
        horizon fail."""
        horizon = clock - dt.timedelta(days=self.retention_days())
        expired = F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= wall_clock(horizon))
        return self._change("purge", clock, expired, lambda rows: rows.where(~expired), other=horizon.isoformat())
