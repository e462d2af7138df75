"""Procedure-style operations applied to a whole column of calls at once.

The guarded insert takes one value per call and, when the value passes a
guard, inserts it into a fixed-point column; each call gets a status. Run
over a DataFrame of calls it is one projection plus one append, instead of
one statement per call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.tables import Table

SUCCEEDED = "Succeeded."
TOO_SMALL = "Too Small"
FAILED_PREFIX = "Failed: "


def guard_above(threshold: float) -> Callable:
    """Guard that passes values strictly greater than ``threshold`` (NaN never does)."""

    def guard(value: Column) -> Column:
        return ~F.isnan(value) & (value > F.lit(threshold))

    return guard


def guarded_insert(
    calls: DataFrame,
    value_col: str,
    target: Table,
    guard,
    key_col: str = "call_id",
) -> DataFrame:
    """Insert each call's value into ``target``'s single column when it
    passes ``guard``; return key, status and the inserted value.

    A NULL value gives a NULL status and inserts nothing. A value that passes
    the guard but does not fit the target's type (after rounding half away
    from zero to its scale) inserts nothing and gets ``Failed: `` plus the
    reason.
    """
    field = target.schema.fields[0]
    value = F.col(value_col)
    converted = value.try_cast(field.dataType)
    status = (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(
            guard(value),
            F.when(converted.isNotNull(), F.lit(SUCCEEDED)).otherwise(
                F.concat(
                    F.lit(FAILED_PREFIX),
                    F.lit(f"value does not fit {field.dataType.simpleString()}: "),
                    value.cast("string"),
                )
            ),
        )
        .otherwise(F.lit(TOO_SMALL))
    )
    results = calls.select(
        F.col(key_col),
        status.alias("status"),
        F.when(status == F.lit(SUCCEEDED), converted).alias(field.name),
    )
    target.append(results.where(F.col("status") == F.lit(SUCCEEDED)).select(field.name))
    return results

