"""Joins by time bucket and by key set.

Spark picks the physical join from the measured size of each side: a small
side (one city's weather, the names of loaded files) is broadcast, and where
both are large, adaptive execution splits the partitions of hot keys, such as
the busiest hour or the largest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.time import truncate


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """Rows whose ``key`` is (``keep=True``) or is not (``keep=False``) among ``keys``."""
    return rows.join(keys.select(key), key, "left_semi" if keep else "left_anti")


def bucket_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, unit: str = "hour", how: str = "left") -> DataFrame:
    """Pair each left row with every right row whose timestamp falls in the
    same wall-clock ``unit`` bucket.

    With ``how='left'`` a left row without a match (or with a NULL timestamp)
    is kept once with NULL right columns. The output has the left columns
    followed by the right columns.
    """
    left_k = left.withColumn("_bucket", truncate(F.col(left_ts), unit))
    right_k = right.withColumn("_bucket", truncate(F.col(right_ts), unit))
    joined = left_k.join(right_k, left_k["_bucket"] == right_k["_bucket"], how)
    return joined.select([left_k[c] for c in left.columns] + [right_k[c] for c in right.columns])
