"""Row versions kept by closing day, so that expired history frees its storage.

The rows of a table lie in an ordinary partitioned Parquet table of the Spark
catalog. Rows that were deleted or replaced are in the partition of the day on which
that happened; current rows are in a partition of their own. Purging drops the
partitions of expired days: Spark removes their files and reads no data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.time import wall_clock
from wharf.workspace import run_dir

#: The closing day of rows that are still current.
CURRENT = dt.date(9999, 12, 31)


class DatedHistory:
    """A table made from ``rows`` at ``created_at``, whose earlier states stay readable
    until they are purged. It belongs to the session that makes it, and only that
    session changes it. Each change writes the current rows anew."""

    def __init__(self, rows: DataFrame, created_at: dt.datetime):
        self.spark, self.columns, self.changes, self.kept_since = rows.sparkSession, rows.columns, 0, created_at
        database = f"history_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE DATABASE {database} LOCATION '{run_dir(self.spark, 'history')}'")
        self.name = f"{database}.versions"
        first = self._version(rows, wall_clock(created_at), F.lit(None))
        first.write.partitionBy("_closed_on", "_change").format("parquet").saveAsTable(self.name)

    def _version(self, rows: DataFrame, opened_at: Column, closed_at: Column) -> DataFrame:
        closed_at = closed_at.cast("timestamp_ntz")
        return rows.select(
            *self.columns,
            opened_at.alias("_opened_at"),
            closed_at.alias("_closed_at"),
            F.coalesce(closed_at.cast("date"), F.lit(CURRENT)).alias("_closed_on"),
            F.lit(self.changes).alias("_change"),
        )

    def _versions(self) -> DataFrame:
        """All versions; of current rows only those of the last change, should one have been cut off."""
        rows = self.spark.table(self.name)
        return rows.where((F.col("_closed_on") < F.lit(CURRENT)) | (F.col("_change") == self.changes))

    def current(self) -> DataFrame:
        return self._versions().where(F.col("_closed_on") == F.lit(CURRENT)).select(self.columns)

    def delete(self, predicate: Column, at: dt.datetime) -> None:
        """Delete the rows where ``predicate`` is true; where it is null they stay."""
        rows = self._versions().where(F.col("_closed_on") == F.lit(CURRENT))
        self.changes += 1
        closed_at = F.when(predicate, wall_clock(at))
        self._version(rows, F.col("_opened_at"), closed_at).write.insertInto(self.name)
        self._drop(CURRENT, self.changes - 1)

    def as_of(self, at: dt.datetime) -> DataFrame:
        """The rows as they were at ``at``; fails for a time whose history may be gone."""
        if at < self.kept_since:
            raise ValueError(f"history is kept since {self.kept_since}")
        open_then = F.col("_closed_at").isNull() | (F.col("_closed_at") > wall_clock(at))
        return self._versions().where((F.col("_opened_at") <= wall_clock(at)) & open_then).select(self.columns)

    def purge(self, clock: dt.datetime, days: int) -> None:
        """Forget states older than ``days`` before ``clock``, and drop the rows of all
        days that ended by then. Current rows are not touched."""
        self.kept_since = max(self.kept_since, clock - dt.timedelta(days=days))
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            day, change = (part.split("=")[1] for part in row.partition.split("/"))
            if dt.date.fromisoformat(day) < self.kept_since.date():
                self._drop(dt.date.fromisoformat(day), int(change))

    def _drop(self, day: dt.date, change: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION (_closed_on = DATE'{day}', _change = {change})")
