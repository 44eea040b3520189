"""Hard negatives for contrastive training: rows of another label nearly as close to an
anchor as its positives.

Scores are exact integer inner products, found by the method of the Four Russians. The
entries of a candidate are laid out as bit planes, eight dimensions to a byte. For every
eight dimensions an anchor has a table with the sum of its entries over each of the 256
subsets, so one byte looks up what eight dimensions of one plane give. Planes are shifted
and added up from the highest; that one counts negatively, as in two's complement.

Anchors meet all rows in blocks. A task keeps the best candidates of the anchors it has at
hand, and only these leave it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.vectors import beside, blocks, matrix, usable

#: Steps that an entry's unit is divided into.
STEPS = 256
ANCHOR_ROWS = 128
CANDIDATE_ROWS = 4096
_SLICE = 512


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Bytes of the bit planes of whole numbers ``x`` (rows by dimensions): planes from the
    highest, then groups of eight dimensions, then rows."""
    count = int(max(x.max(initial=0), ~x.min(initial=0))).bit_length() + 1
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % 8)))
    planes = (x[None] >> np.arange(count - 1, -1, -1)[:, None, None] & 1).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(planes, axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions, each anchor's sums over all subsets: groups by 256 by anchors."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, k, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for at in range(0, len(total), _SLICE):
        own = total[at:at + _SLICE]
        for p, plane in enumerate(planes):
            own *= 2
            for table, index in zip(sums, plane[:, at:at + _SLICE]):
                found = table.take(index, axis=0)
                own += found
            if p == 0:
                np.negative(own, out=own)
    return total


def first_of_each(slot: np.ndarray, score: np.ndarray, key: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of every slot, ties by the smaller key."""
    order = np.lexsort((key, -score, slot))
    start = np.searchsorted(slot[order], slot[order])
    return order[np.arange(len(order)) - start < count]


def _packed(columns: list[pa.Array]) -> dict[str, object]:
    """Block row of candidates: ``vec_id, label, embedding``."""
    ids, labels = (c.to_numpy().astype(np.int64) for c in columns[:2])
    planes = bit_planes(_whole(columns[2]))
    return {"low": int(labels.min()), "high": int(labels.max()), "ids": ids.tobytes(), "labels": labels.tobytes(), "planes": planes.tobytes(), "depth": len(planes)}


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(STEPS * matrix(column)).astype(np.int64)


_CANDIDATES = "low long, high long, ids binary, labels binary, planes binary, depth long"
_ANCHORS = "anchor_low long, anchor_high long, anchor_ids binary, anchor_labels binary, anchor_x binary, limits binary"
_FOUND = "anchor_id long, positive long, positive_score long, vec_id long, score long"


def _packed_anchors(columns: list[pa.Array]) -> dict[str, object]:
    """Block row of anchors: ``vec_id, label, embedding`` and, for negatives, the list of
    positives with their scores."""
    ids, labels = (c.to_numpy().astype(np.int64) for c in columns[:2])
    limits = b""
    if len(columns) > 3:
        rows = np.repeat(np.arange(len(ids)), columns[3].value_lengths().to_numpy())
        limits = np.stack([rows, *(x.to_numpy() for x in columns[3].flatten().flatten())]).astype(np.int64).tobytes()
    return {"anchor_low": int(labels.min()), "anchor_high": int(labels.max()), "anchor_ids": ids.tobytes(), "anchor_labels": labels.tobytes(),
            "anchor_x": _whole(columns[2]).tobytes(), "limits": limits}


@lru_cache(maxsize=2)
def _tables(x: bytes, anchors: int, depth: int) -> np.ndarray:
    """Subset sums of a block of anchors, in 32 bits where all scores fit."""
    x = np.frombuffer(x, np.int64).reshape(anchors, -1)
    sums = subset_sums(x)
    return sums.astype(np.int32) if int(np.abs(x).sum(axis=1).max()) << depth < 1 << 31 else sums


def _search(batches, count: int, share: int | None):
    """Best candidates of every anchor, kept while the block of anchors stays the same.
    Without ``share`` they have the anchor's label. With it they have another one, and a
    score from ``share`` percent of a positive's up to all of it."""
    number, best = None, None

    def result():
        return pa.RecordBatch.from_arrays([pa.array(x) for x in best], [x.split()[0] for x in _FOUND.split(", ")])

    for batch in batches:
        for row in batch.to_pylist():
            if row["anchor_block"] != number:
                if number is not None and len(best[0]):
                    yield result()
                number, best = row["anchor_block"], np.zeros((5, 0), np.int64)
            anchors, own_labels, ids, labels = (np.frombuffer(row[k], np.int64) for k in ("anchor_ids", "anchor_labels", "ids", "labels"))
            planes = np.frombuffer(row["planes"], np.uint8).reshape(row["depth"], -1, len(ids))
            score = scores(planes, _tables(row["anchor_x"], len(anchors), row["depth"]))
            other = labels[:, None] != own_labels
            if share is None:
                fits = ~other & (ids[:, None] != anchors)
                if len(ids) > count:
                    # What doesn't reach the block's own first ones can't be among the first of all.
                    least = np.where(fits, score, np.iinfo(score.dtype).min)
                    fits &= score >= np.partition(least, len(ids) - count, axis=0)[len(ids) - count]
                rows, columns = np.nonzero(fits)
                found = np.stack([anchors[columns], np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), ids[rows], score[rows, columns]])
                best = np.concatenate([best, found], axis=1)
                best = best[:, first_of_each(best[0], best[4], best[3], count)]
                continue
            place, positive, limit = np.frombuffer(row["limits"], np.int64).reshape(3, -1)
            for k in range(len(place)):
                own = score[:, place[k]].astype(np.int64)
                rows = np.flatnonzero((share * limit[k] <= 100 * own) & (own <= limit[k]) & other[:, place[k]])
                if len(rows):
                    rows = rows[np.lexsort((ids[rows], -own[rows]))[:count]]
                    same = lambda x: np.full(len(rows), x)
                    best = np.concatenate([best, [same(anchors[place[k]]), same(positive[k]), same(limit[k]), ids[rows], own[rows]]], axis=1)
            best = best[:, first_of_each(_pairs(best), best[4], best[3], count)]
    if number is not None and len(best[0]):
        yield result()


def _pairs(best: np.ndarray) -> np.ndarray:
    """A number for every pair of anchor and positive."""
    return np.unique(best[:2], axis=1, return_inverse=True)[1].reshape(-1)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """Hard negatives in ``vectors`` (``vec_id``, ``embedding``, ``label``) for ``anchors``, some
    of its rows.

    Entries become whole 256ths, rounded down, and scores are their inner products. An
    anchor's positives are the ``positives`` other rows of its label that score highest. For
    each, the negatives are the first ``negatives`` rows of other labels that score at most
    as high as the positive and at least ``share`` percent of that. Ties go to the smaller
    ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor without either gives no row.

    Rows with a null id, label or vector, with null or non-finite entries or of another
    length than most take no part, nor do rows with an anchor's own id as its positives.
    Equal rows count once. Rows that share an id and differ are all candidates; the one with
    the smallest label, then vector, is the anchor."""
    columns = ["vec_id", "label", "embedding"]
    typed = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where("vec_id is not null and label is not null")
    rows = written(usable(typed(vectors)).select(*columns).distinct(), "vectors")
    # In the order of labels most blocks hold one only, and positives are looked for in few.
    ordered = lambda df: df.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
    candidates = written(blocks(ordered(rows), CANDIDATE_ROWS, _packed, _CANDIDATES), "candidate-planes")
    chosen = rows.join(typed(anchors).select("vec_id").distinct(), "vec_id", "left_semi")
    chosen = written(chosen.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")

    def packed(df: DataFrame) -> DataFrame:
        return written(blocks(ordered(df), ANCHOR_ROWS, _packed_anchors, _ANCHORS).withColumnRenamed("block", "anchor_block"), "anchor-blocks")

    of_label = beside(packed(chosen), candidates, (F.col("anchor_low") <= F.col("high")) & (F.col("low") <= F.col("anchor_high")))
    near = _ranked(of_label.mapInArrow(lambda b: _search(b, positives, None), _FOUND).distinct(), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("positive"), "score")).alias("limits"))
    limited = packed(chosen.join(near, "vec_id").select(*columns, "limits"))
    found = beside(limited, candidates, F.lit(True)).mapInArrow(lambda b: _search(b, negatives, share), _FOUND).distinct()
    return _ranked(found, ["anchor_id", "positive"], negatives).select(
        "anchor_id", F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
