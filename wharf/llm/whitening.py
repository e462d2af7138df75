"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors form a tall matrix. Each pass over it sums one small Gram
matrix, whose Cholesky factor makes the rows closer to orthonormal through a
triangular solve; the factors multiplied together are the R of a QR
decomposition. The singular vectors of R are the principal components, without
the squared condition number that a plain covariance matrix would bring in. A
small shift keeps the first factors regular when dimensions depend on each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import free_name, stored
from wharf.workspace import run_dir

PASSES = 3
MERGES = 8  # tasks that add up the sums of all others
ROWS = 4096  # vectors turned into numbers at a time
EPS = np.finfo(float).eps


def steps(vector: Column, per_unit: int) -> Column:
    """``vector`` in whole steps of 1 / ``per_unit``, rounded down; null if it is null
    or holds an entry that is null or not finite."""
    value = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(value, lambda x: F.floor(x * per_unit)))


def _blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors of ``column`` as rows of numbers; shorter ones end in zeros."""
    for at in range(0, len(column), ROWS):
        some = column.slice(at, ROWS)
        sizes, values = some.value_lengths().to_numpy(zero_copy_only=False), some.flatten().to_numpy(zero_copy_only=False)
        block = np.zeros((len(some), width), np.int64)
        block[np.arange(width) < sizes[:, None]] = values
        yield block


def _sum(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of ``vectors``. Each task sends one
    matrix, and a few tasks add these up, so the driver receives few."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for one in parts:
            total = one if total is None else total + one
        if total is not None:
            row = [pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str]), pa.array([list(total.shape)], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(row, ["sum", "kind", "shape"])

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(block) for batch in batches for block in _blocks(batch["x"], width))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(_matrix(row) for batch in batches for row in batch.to_pylist())

    schema = "sum binary, kind string, shape array<int>"
    rows = vectors.mapInArrow(one_task, schema).repartition(MERGES).mapInArrow(merge, schema).collect()
    return sum(_matrix(row) for row in rows) if rows else None


def _matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["sum"], row["kind"]).reshape(row["shape"])


def _factor(gram: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted by as much as rounding may have taken off."""
    shift = EPS * len(gram) * max(np.trace(gram), 1e-200)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4, per_unit: int = 256) -> DataFrame:
    """``rows`` on their leading principal components, each scaled to variance one.

    Vectors are taken in whole steps of 1 / ``per_unit``. Every different vector
    counts once in the mean and the covariance, so copies do not weigh more.
    Rows whose vector is null or holds an entry that is null or not finite are
    dropped; shorter vectors count as ending in zeros, and entries beyond a long
    as its limit. New columns, which replace those of the same name:

    - ``n``: the number of different vectors
    - ``deviation``: the squared distance from the mean times n squared, in
      steps, exact; null beyond 38 digits
    - ``whitened``: one number for each component, by falling variance.
      Dimensions that depend on each other leave fewer than ``components``,
      equal vectors leave none
    - ``explained``: the share of each component in the whole variance
    - ``identity_error``: the largest difference between the covariance of
      ``whitened`` over all different vectors and the identity
    """
    path = run_dir(rows.sparkSession, "whitening")
    in_steps = free_name(rows, "_steps")
    rows = rows.withColumn(in_steps, steps(F.col(vector), per_unit)).where(F.col(in_steps).isNotNull())
    fit = stored(rows.select(F.col(in_steps).alias("x")).distinct(), f"{path}/vectors")
    width = max(fit.agg(F.max(F.size("x"))).first()[0] or 0, 1)
    # Halves of each number are summed apart, so that no sum leaves a long.
    halves = _sum(fit, width, lambda x: np.stack([np.ones_like(x), x >> 32, x & 0xFFFFFFFF]).sum(axis=1))
    halves = np.zeros((3, width), np.int64) if halves is None else halves
    n, sums = int(halves[0, 0]), [(int(a) << 32) + int(b) for a, b in halves[1:].T]
    mean = np.array([s / max(n, 1) for s in sums])
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = (x - mean).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q

    def gram(x: np.ndarray) -> np.ndarray:
        q = orthogonal(x)
        return q @ q.T

    whole = np.eye(width) * (n > 0)
    for _ in range(PASSES if n else 0):
        factors.append(_factor(_sum(fit, width, gram)))
        whole = factors[-1] @ whole
    _, sigma, axes = np.linalg.svd(whole)
    noise = 100 * width * EPS * max(np.abs(mean).max() * n**0.5, sigma[0], 1)
    kept = min(int((sigma > noise).sum()), components)
    scaled = axes[:kept] * (n**0.5 / sigma[:kept, None])
    explained = sigma[:kept] ** 2 / max((sigma**2).sum(), 1e-200)

    def spread(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled.T
        return w.T @ w

    error = float(np.abs(_sum(fit, width, spread) / n - np.eye(kept)).max()) if kept else 0.0
    largest = max(map(abs, sums))

    def deviations(x: np.ndarray) -> list[Decimal | None]:
        bound = n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + largest
        if width * bound**2 >= 1 << 63:
            x = x.astype(object)
        exact = ((n * x - np.array(sums, x.dtype)) ** 2).sum(axis=1)
        return [Decimal(int(d)) if d < 10**38 else None for d in exact]

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(column: pa.Array) -> pa.Array:
        far, near = [], []
        for block in _blocks(column, width):
            far += deviations(block)
            near += ((block - mean) @ scaled.T).tolist()
        return pa.StructArray.from_arrays([pa.array(far, pa.decimal128(38, 0)), pa.array(near, pa.list_(pa.float64()))], ["deviation", "whitened"])

    rows = rows.withColumn(in_steps, project(in_steps))
    return rows.withColumns(
        {
            "n": F.lit(n).cast("long"),
            "deviation": F.col(in_steps)["deviation"],
            "whitened": F.col(in_steps)["whitened"],
            "explained": F.lit(explained.tolist()).cast("array<double>"),
            "identity_error": F.lit(error),
        }
    ).drop(in_steps)
