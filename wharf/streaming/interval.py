"""Jobs that run again and again on a fixed interval.

Structured Streaming keeps the time: a source of one row per trigger makes each
trigger one run, and the stream's checkpoint remembers how many have been done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_every(
    spark: SparkSession, job: Callable[[int], None], interval: str, checkpoint: str, runs: int | None = None
) -> StreamingQuery:
    """Call ``job`` with the number of the run, from 0, now and after every ``interval``
    (``"1 minute"``) until the query is stopped; with ``runs``, that many times at most.

    After a restart from the same ``checkpoint`` the count goes on. A run that was cut
    off is called again with the same number, so a job that writes should do it under
    a token made of that number.
    """

    def tick(_, number: int) -> None:
        if runs is None or number < runs:
            job(number)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return ticks.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def suspend_after(query: StreamingQuery, runs: int) -> None:
    """Wait until ``runs`` runs are done, then stop; raises if a run failed."""
    while not query.awaitTermination(0.1):
        done = query.lastProgress
        if done and done["batchId"] >= runs - 1:
            query.stop()
            return
