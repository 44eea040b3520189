"""Whitening of embeddings by a covariance that comes from squares alone.

The covariance of two dimensions is half of what the variance of their sum has beyond
their own variances. So the one thing to aggregate is the square of centred values, for
every dimension and for the sum of every two. Embeddings become whole numbers first, which
makes those sums exact: they don't depend on how rows are dealt out, and nothing is lost
when close figures are subtracted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.vectors import matrix, usable

#: Steps that an entry's unit is divided into.
STEPS = 256
_ROWS = 2048


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(STEPS * matrix(column)).astype(np.int64)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.int64)


def _exact_sums(fit: DataFrame, measure) -> list[int]:
    """Sum of ``measure`` of all vectors, an array of whole numbers for some rows at a time.
    Tasks add up theirs; Spark adds up those of the tasks, each figure by itself."""

    def run(batches):
        total = None
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                own = measure(_unpacked(batch.column(0).slice(at, _ROWS))).astype(object)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.decimal128(38, 0))], ["place", "total"])

    totals = fit.select("x").mapInArrow(run, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(row.total) for row in totals.orderBy("place").toLocalIterator()]


def _squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of dimension 0 plus each later one, and so on."""
    sums = [(x * x).sum(axis=0)]
    for i in range(x.shape[1] - 1):
        both = x[:, i:i + 1] + x[:, i + 1:]
        sums.append((both * both).sum(axis=0))
    return np.concatenate(sums)


def covariance(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors in ``fit``, a whole number near the mean of every dimension, the
    exact sums of what is beyond it, and the covariance matrix (divisor n)."""
    n, *sums = _exact_sums(fit, lambda x: np.append(len(x), x.sum(axis=0)))
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    squares = _exact_sums(fit, lambda x: _squares(x - centre))
    size = len(rest)
    # n times a sum of squares less the squared sum: n**2 times the variance, still exact.
    single = [n * q - r * r for q, r in zip(squares, rest)]
    cov, at = np.zeros((size, size)), size
    for i in range(size):
        cov[i, i] = single[i] / n**2
        for j in range(i + 1, size):
            cov[i, j] = cov[j, i] = (n * squares[at] - (rest[i] + rest[j]) ** 2 - single[i] - single[j]) / (2 * n**2)
            at += 1
    return n, centre, np.array(rest, object), cov


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Leading whitened components of ``vectors`` (``vec_id``, ``embedding``; others ignored).

    Entries become whole 256ths, rounded down. Covariance and mean are those of the
    different vectors: copies count once. Returns a row for each vector and component:
    ``vec_id``; ``component`` from 1, by falling variance; ``n``, the number of different
    vectors; ``deviation``, the exact sum over dimensions of (n * x - sum of x)**2;
    ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, how far the covariance of the whitened values, measured on them, is
    from the identity. A component's sign is that of its largest entry.

    Rows with a null vector, with null or non-finite entries, or of another length than most
    are left out; repeated rows and ids each give their own rows, a null ``vec_id`` stays
    null. Components without variance have null for ``whitened``, and an empty table gives no rows."""
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))

    def pack(batches):
        for batch in batches:
            x = _whole(batch.column(1)).astype(np.int32) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "x"])

    packed = rows.mapInArrow(pack, "vec_id long, x binary")
    fit = written(packed.select("x").distinct(), "different-vectors")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fit.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    n, centre, rest, cov = covariance(fit)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    trace = float(np.trace(cov))
    varied = values > 1e-12 * max(trace, 1e-300)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), np.nan)
    mean = np.array([r / n for r in rest])

    def project(x):
        return ((x - centre) - mean) @ axes * scale

    def moments(batches):
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            z = np.nan_to_num(project(_unpacked(batch.column(0)))) if len(batch) else np.zeros((0, len(values)))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    spread = np.zeros(len(values) ** 2)
    for row in fit.select("x").mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        spread[row.place] = row.total / n
    off = float(np.abs(spread.reshape(len(values), -1) - np.diag(varied.astype(float))).max())
    squared = sum(int(r) ** 2 for r in rest)
    rest64 = rest.astype(np.int64)

    def transform(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _unpacked(batch.column(1))
            own, cross = ((x - centre) ** 2).sum(axis=1).tolist(), ((x - centre) @ rest64).tolist()
            deviation = pa.array([n * n * q - 2 * n * c + squared for q, c in zip(own, cross)], pa.decimal128(38, 0))
            z = project(x)
            for k in range(len(values)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(x), k + 1, np.int32)), pa.array(np.full(len(x), n)), deviation,
                     pa.array(z[:, k], mask=np.isnan(z[:, k])), pa.array(np.full(len(x), values[k] / trace if trace > 0 else np.nan), from_pandas=True),
                     pa.array(np.full(len(x), off))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.mapInArrow(transform, schema)
