"""Change feeds: follow the rows appended to a table with Structured Streaming.

A :class:`~wharf.operators.tables.Table` makes each write visible through one
record of its commit log, so the log is the table's change feed. Streaming
the log folder with the JSON file source yields the commits in order; each
micro-batch reads only the segments those commits name, transforms them and
appends the result to the target under a token derived from the batch id.
A replayed micro-batch commits the same token again, which the target's log
ignores, so every appended source row reaches the target exactly once.
Progress lives in the streaming checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators.tables import LOG_SCHEMA, Table

APPEND_KINDS = ("append", "load")


def commits(source: Table) -> DataFrame:
    """Streaming DataFrame of the source table's commit rows (commit files
    only; the log's checkpoint files repeat earlier commits)."""
    return (
        source.spark.readStream.schema(LOG_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .json(f"{source.root}/_log")
    )


def follow_appends(
    source: Table,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends ``transform(new source rows)`` to ``target``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    everything available now, then stop; ``{"processingTime": "1 minute"}``
    runs it on an interval until the query is stopped).
    """
    trigger = trigger or {"availableNow": True}

    def apply(batch: DataFrame, batch_id: int) -> None:
        paths = [
            r.data_path
            for r in batch.where(F.col("kind").isin(*APPEND_KINDS) & F.col("data_path").isNotNull())
            .select("data_path", "seq")
            .orderBy("seq")
            .collect()
        ]
        # The log folder still holds commits that replayed a token; the table does not count them.
        counted = {record.data_path for record in source.log()} if paths else set()
        paths = [path for path in paths if path in counted]
        if not paths:
            return
        target.append(transform(source.read_paths(paths)), token=f"{checkpoint}#{batch_id}")

    writer = commits(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**trigger).start()
