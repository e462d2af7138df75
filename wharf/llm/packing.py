"""Columns of numbers packed into binary values, so that a shuffle moves a few
large rows instead of one row per hash."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_by(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """One row for each distinct ``part``, holding its share of every column."""
    order = np.argsort(part, kind="stable")
    values, starts = np.unique(part[order], return_index=True)
    columns = {name: np.ascontiguousarray(x[order]) for name, x in columns.items()}
    for value, a, b in zip(values.tolist(), starts, [*starts[1:], len(part)]):
        yield {"part": value, **{name: x[a:b].tobytes() for name, x in columns.items()}}


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def part_count(docs: DataFrame, text: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the texts fill together."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // part_bytes


def give_back() -> None:
    """Return freed memory to the system; Python workers keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task`` over record batches, after which its worker gives freed memory back to
    the system. Spark keeps idle workers, beside whatever runs next."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    return run
