"""Near-copies among embeddings by counting collisions on many lines.

Every vector is projected on a few dozen random lines. On each line, a window around a
vector's own place holds the vectors that lie close to it there. Close vectors fall into
most of each other's windows, others into few: those that miss too many are dropped, and
only the rest have their cosine worked out. How many windows a pair has to share follows
from the recall wanted for a pair just at the limit; closer pairs share more.

The windows of a line are stretches of one sorted list. With the sorted list kept as sets
of bits that grow by one vector at a time, a window is the difference of two of them, and
64 pairs are counted by each machine operation, whatever the length of the vectors.

Equal vectors are one from the start. The others meet in blocks of rows; what leaves a
task is the links that a vector has there and one vector that they lead to, so large
groups of near-copies aren't written out pair by pair.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import written
from tidemark.llm.vectors import beside, blocks, matrix, usable

LINES = 28
#: Half a window in deviations of what a pair at the limit is apart on a line.
REACH = 1.5
RECALL = 0.995
#: Rows of a block; 64 of them share a machine word.
ROWS = 1024
_PAIRS = 1 << 16


def least_collisions(lines: int = LINES, reach: float = REACH, recall: float = RECALL) -> int:
    """Windows that a pair has to share: the most that ``recall`` of the pairs at the limit reach."""
    chance = math.erf(reach / math.sqrt(2))
    missed = 0.0
    for count in range(lines + 1):
        missed += math.comb(lines, count) * chance**count * (1 - chance) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


@lru_cache(maxsize=2)
def _lines(size: int) -> np.ndarray:
    return np.random.default_rng(23).standard_normal((size, LINES))


@lru_cache(maxsize=2)
def _sorted_block(vectors: bytes, rows: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A block's vectors, and for each line its sorted places and the sets of its first
    0, 1, 2, ... vectors in that order."""
    unit = np.frombuffer(vectors, np.float64).reshape(rows, -1)
    places = unit @ _lines(unit.shape[1])
    single = np.zeros((rows, ROWS // 64), np.uint64)
    single[np.arange(rows), np.arange(rows) // 64] = np.uint64(1) << (np.arange(rows) % 64).astype(np.uint64)
    ordered, firsts = [], []
    for line in places.T:
        order = np.argsort(line, kind="stable")
        ordered.append(line[order])
        firsts.append(np.concatenate([np.zeros((1, ROWS // 64), np.uint64), np.bitwise_or.accumulate(single[order], axis=0)]))
    return unit, ordered, firsts


def colliding(queries: np.ndarray, block: tuple, half: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the block that share enough windows."""
    _, ordered, firsts = block
    least = least_collisions()
    # Counters in bit planes start so that the last collision needed overflows them.
    depth = least.bit_length()
    passed = np.zeros((len(queries), ROWS // 64), np.uint64)
    planes = [np.full_like(passed, ~np.uint64(0) if (1 << depth) - least >> k & 1 else 0) for k in range(depth)]
    for line, places, first in zip((queries @ _lines(queries.shape[1])).T, ordered, firsts):
        carry = first[np.searchsorted(places, line + half, "right")] ^ first[np.searchsorted(places, line - half, "left")]
        for plane in planes:
            over = plane & carry
            plane ^= carry
            carry = over
        passed |= carry
    rows, words = np.nonzero(passed)
    bits = np.unpackbits(passed[rows, words].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return rows[at], words[at] * 64 + bit


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest place that links ``a, b`` lead to from each of ``size`` places."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(batches, least: float):
    """For each pair of blocks: vectors with links, how many rows those lead to, and one
    vector that they reach."""
    half = REACH * math.sqrt(2 - 2 * least)
    for batch in batches:
        for row in batch.to_pylist():
            ids, copies, others, other_copies = (np.frombuffer(row[k], np.int64) for k in ("ids", "copies", "ids_b", "copies_b"))
            block = _sorted_block(row["vectors"], len(ids))
            queries = np.frombuffer(row["vectors_b"], np.float64).reshape(len(others), -1)
            if queries.shape[1] != block[0].shape[1]:
                continue
            b, a = colliding(queries, block, half)
            if row["block"] == row["block_b"]:
                a, b = a[a < b], b[a < b]
            close = [np.einsum("ij,ij->i", block[0][a[k:k + _PAIRS]], queries[b[k:k + _PAIRS]]) >= least for k in range(0, len(a), _PAIRS)]
            if not close or not (close := np.concatenate(close)).any():
                continue
            a, b = a[close], b[close]
            own = row["block"] == row["block_b"]
            nodes = ids if own else np.concatenate([ids, others])
            far = b if own else b + len(ids)
            links = np.bincount(a, other_copies[b], len(nodes)) + np.bincount(far, copies[a], len(nodes))
            linked = np.flatnonzero(links)
            root = _roots(a, far, len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)), pa.array(nodes[root[linked]])], ["a", "links", "b"])


def _packed(columns: list[pa.Array]) -> dict[str, object]:
    """Block row of ``class_id, copies, embedding`` with unit vectors."""
    x = matrix(columns[2])
    return {"ids": columns[0].to_numpy().tobytes(), "copies": columns[1].to_numpy().tobytes(), "vectors": (x / np.linalg.norm(x, axis=1, keepdims=True)).tobytes()}


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Near-copies in ``vectors`` (``vec_id``, ``embedding``; others are ignored): pairs with a
    cosine of ``least`` or more in double precision.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows it is
    linked with; ``component_id``, the smallest ``vec_id`` that links lead to, its own
    included; and ``kept``, true for the row with that id. No pair below the limit is
    linked. A pair exactly at the limit is found with a chance of at least 99.5%, closer
    pairs more surely and equal vectors always.

    Null and zero vectors, those with null or non-finite entries and those of another length
    than most link with nothing. Rows that share a ``vec_id`` share a component, and links
    of different vectors under one id are added up. Rows with a null id link with nothing
    and are kept. The work grows with the square of the number of different vectors, at a
    few nanoseconds a pair."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = usable(vectors).where(F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    classes = written(sound.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).select("class_id", "copies", "embedding"), "classes")
    packed = written(blocks(classes, ROWS, _packed, "ids binary, copies binary, vectors binary"), "vector-blocks")
    pairs = beside(packed, packed.toDF(*(f"{c}_b" for c in packed.columns)), F.col("block") <= F.col("block_b"))
    links = written(pairs.mapInArrow(lambda batches: _links(batches, least), "a long, links long, b long"), "vector-links")

    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "class_id")
    others = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    found = classes.join(others, "class_id", "left").join(groups, "class_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    rows = vectors.join(found, (vectors.embedding == found.embedding) & vectors.vec_id.isNotNull(), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
