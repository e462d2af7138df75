"""Check a finished load against the files that it came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_load(parsed: DataFrame, loaded: DataFrame, columns: list[str]) -> DataFrame:
    """Per file, how the rows that were ``loaded`` differ from its valid lines.

    ``parsed`` is what a parser makes of the files. Like ``loaded`` it has ``file_name``,
    ``line_no`` and the typed ``columns``; a line stands there once and may have been
    loaded any number of times. Values are equal if they
    are the same or both null. A row's own line decides which group it falls in, so a
    large file is spread over many tasks until only counts are left.
    """
    key = ["file_name", "line_no"]
    loaded = loaded.select(*key, F.struct(*columns).alias("row"))
    lines = parsed.select(*key, F.when(F.col("_reason").isNull(), F.struct(*columns)).alias("line"))
    same = reduce(Column.__and__, (F.col(f"row.{c}").eqNullSafe(F.col(f"line.{c}")) for c in columns))
    is_row, is_line = F.col("row").isNotNull(), F.col("line").isNotNull()
    by_line = lines.join(loaded, key, "full").groupBy(*key).agg(
        F.max(is_line.cast("long")).alias("valid"),
        F.count_if(is_row).alias("rows"),
        F.count_if(is_row & is_line & ~same).alias("changed"),
    )
    valid, rows = F.col("valid"), F.col("rows")
    return by_line.groupBy("file_name").agg(
        F.sum(valid).alias("valid_lines"),
        F.sum(rows).alias("loaded_rows"),
        F.count_if((valid == 1) & (rows == 0)).alias("missing_lines"),
        F.sum(F.greatest(rows - 1, F.lit(0))).alias("repeated_rows"),
        F.sum(F.when(valid == 0, rows).otherwise(0)).alias("unknown_rows"),
        F.sum("changed").alias("changed_rows"),
    )
