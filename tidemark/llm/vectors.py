"""Embedding tables: which vectors count, and blocks of them that meet block by block.

Comparing a set of vectors with all others is a join without a key. It runs here between
blocks of some thousand rows, each packed into one row of bytes, so that tasks work on
whole matrices and no pair of vectors is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of this size and more count as non-finite: whole numbers made of smaller ones
#: keep their squares and products exact in 64 bits.
LARGEST = 1 << 14


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (``vec_id``, ``embedding``) whose vector has the table's commonest
    length (the larger one of equally common lengths) and only finite entries."""
    sound = vectors.where(F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))), F.lit(False)) & (F.size("embedding") > 0))
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sound.where(F.size("embedding") == (length.n if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, as doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def blocks(rows: DataFrame, size: int, pack: Callable[[list[pa.Array]], dict[str, object]], schema: str) -> DataFrame:
    """``rows`` in blocks of at most ``size``, taken in the order of each partition.

    ``pack`` turns the columns of a block into one row with the columns of ``schema``;
    ``block`` numbers the blocks. Numbers hold once the result is written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, number = [], 0, TaskContext.get().partitionId() << 32

        def whole(parts):
            table = pa.Table.from_batches(parts).combine_chunks()
            return pa.RecordBatch.from_pylist([{"block": number, **pack([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns])}])

        for batch in batches:
            while len(batch):
                part = batch.slice(0, size - count)
                batch = batch.slice(len(part))
                held.append(part)
                count += len(part)
                if count == size:
                    yield whole(held)
                    held, count, number = [], 0, number + 1
        if held:
            yield whole(held)

    return rows.mapInArrow(run, f"block long, {schema}")


def beside(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
    """Pairs of blocks that meet ``on``; a task has every left block with many right ones
    in turn. Both sides are dealt out so that their pairs make enough tasks."""
    cores = left.sparkSession.sparkContext.defaultParallelism
    left, right = (side.repartition(max(1, min(n, max(math.ceil(math.sqrt(4 * cores)), n // 64)))) for side, n in ((left, left.count()), (right, right.count())))
    return left.join(right, on)
