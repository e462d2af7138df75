"""Intermediate results, written so that they are computed once and survive a
lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path`` and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sized(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` marked for a broadcast join if they measure ``limit`` bytes as
    text or less; larger ones are left to a shuffle join."""
    total = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rows) if total <= limit else rows


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it, whatever its case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
