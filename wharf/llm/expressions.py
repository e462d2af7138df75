"""Column expressions over words and lines, evaluated by Spark without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Upper-case ASCII letters; only these are folded.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def covered(spans: Column) -> Column:
    """How many positions the (start, end) structs of ``spans`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, span: Column) -> Column:
        return F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])
