"""Data layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(rows: DataFrame) -> DataFrame:
    """Rows spread over the cluster when they arrive in too few partitions.

    Parsing a line or writing a row costs far more than moving it, so input
    that comes in fewer partitions than the cluster has cores (one small
    file, a few unsplittable gzip files, a single row group) is redistributed
    first, by a hash of the whole row: deterministic if a task is retried,
    and unlike round-robin it needs no sort before the shuffle. Input read
    from many splits is left as it is, so at scale this adds no shuffle, and so
    is a stream.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores, F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    return rows
