"""Pipes: standing loads of files arriving under a landing location.

A pipe is a Structured Streaming query over the text files under a landing
root. Spark's file source finds new files (oldest first), remembers which it
has handed out in the checkpoint, and decodes compressed files by extension.
Each micro-batch is numbered into stage lines and loaded with the same
:func:`~wharf.operators.loading.copy_into` as a bulk load, so invalid lines
are quarantined with file and line number and every file gets a load record.

Landing folders that keep growing can pass file-source options through
``source_options`` (for example ``maxFileAge``, or ``cleanSource`` to archive
loaded files) so that each trigger lists fewer files.

Exactly once: the batch's commit to the target carries a token made from the
checkpoint and batch id, and files already recorded as loaded are skipped,
so a micro-batch replayed after a failure adds nothing twice. A micro-batch
takes up to ``max_bytes_per_trigger`` of files as they are stored, which also
bounds what is cached; many small files then need no more batches than a few
large ones. ``max_files_per_trigger`` bounds it by their number instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators.loading import Parser, copy_into
from wharf.operators.tables import Table
from wharf.sources.stage import as_stage, list_objects, qualified_root, scan_columns


@dataclass
class Pipe:
    """Load files arriving under ``landing_root`` into ``target``."""

    spark: SparkSession
    landing_root: str
    target: Table
    parser: Parser
    checkpoint: str
    max_files_per_trigger: int | None = None
    source_options: dict | None = None
    max_bytes_per_trigger: int = 256 << 20

    def stream(self) -> DataFrame:
        """The streaming scan: one row per line with its file columns."""
        reader = self.spark.readStream.format("text").option("recursiveFileLookup", "true")
        for key, value in (self.source_options or {}).items():
            reader = reader.option(key, value)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        elif not {"maxfilespertrigger", "maxbytespertrigger"} & {key.lower() for key in self.source_options or {}}:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        return scan_columns(reader.load(self.landing_root), qualified_root(self.spark, self.landing_root))

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of new files (runs on the driver's stream thread)."""
        batch.persist()
        try:
            copy_into(self.target, as_stage(batch), self.parser, token=f"{self.checkpoint}#{batch_id}")
        finally:
            batch.unpersist()

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start the pipe; by default it loads what has arrived and stops.

        Pass ``{"processingTime": "1 minute"}`` to keep it running.
        """
        trigger = trigger or {"availableNow": True}
        return (
            self.stream()
            .writeStream.foreachBatch(self.load_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def refresh(self) -> None:
        """Catch up on every file already in the landing area, then return."""
        self.start({"availableNow": True}).awaitTermination()

    def status(self) -> DataFrame:
        """Each landing file as LOADED or PENDING, with rows loaded and rejected."""
        files = list_objects(self.spark, self.landing_root).select("file_name")
        loads = self.target.loads().groupBy("file_name").agg(
            F.sum("rows_loaded").alias("rows_loaded"), F.sum("errors_seen").alias("rows_rejected")
        )
        joined = files.join(loads, "file_name", "left")
        loaded = F.col("rows_loaded").isNotNull()
        return joined.select(
            "file_name",
            F.when(loaded, "LOADED").otherwise("PENDING").alias("status"),
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
