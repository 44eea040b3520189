"""Passages that repeat across texts, by a sparse suffix array.

A full suffix array has an entry per word. This one keeps the suffixes at minimisers: of
every 20 neighbouring runs of 30 words, the one with the smallest hash. Equal passages
choose equal places, so any passage of 49 words or more that two texts share has an entry
in both. Entries that no other text has are dropped at once; the others are sorted by
what follows and by what precedes them, and each is compared with its neighbours to the
right and to the left to find how far the match goes.

The sort deals entries out by their whole context, so the entries of a passage that very
many texts hold spread over many tasks.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import ngrams, small_batches, text_words

RUN = 30
WINDOW = 20


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` of every ``WINDOW`` neighbours, over stretches that double in length."""
    size = 1
    while size * 2 <= WINDOW:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:size - WINDOW], values[WINDOW - size:]) if size < WINDOW else values


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of some ``WINDOW`` neighbours."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    edge = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero(_slide(np.concatenate((edge, _slide(hashes, np.minimum), edge)), np.maximum) == hashes)


def _entries(batches):
    for batch in small_batches(batches):
        words = text_words(batch.column(1), fold_case=True)
        keys = ngrams(words.hashes, RUN)
        found = [minimisers(keys[low:max(low, high - RUN + 1)]) for low, high in zip(words.first[:-1], words.first[1:])]
        rows, places = np.repeat(np.arange(len(batch)), [len(x) for x in found]), np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys[words.first[rows] + places].view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(places)],
                                         ["key", "doc_id", "place"])


def _list_rows(lists: pa.ListArray) -> np.ndarray:
    """Row number of every item of a list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))


def _contexts(batches):
    """Words around every entry: ``WINDOW`` before it, backwards, and as many after its
    run. A word takes four bytes, which are zero beyond the ends of the text."""
    steps = np.arange(WINDOW)

    def packed(words):
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(np.arange(len(words) + 1, dtype=np.int32) * np.int32(4 * WINDOW)), pa.py_buffer(words.tobytes())])

    for batch in small_batches(batches, 200):
        words = text_words(batch.column("text"), fold_case=True)
        short = np.append(np.maximum(words.hashes >> np.uint64(32), np.uint64(1)), np.uint64(0)).astype(">u4")
        rows = _list_rows(batch.column("entries"))
        keys, places = batch.column("entries").flatten().flatten()
        low, high = words.first[rows, None], words.first[rows + 1, None]
        at = low + places.to_numpy()[:, None]
        before, after = (packed(short[np.where((x >= low) & (x < high), x, -1)]) for x in (at - 1 - steps, at + RUN + steps))
        yield pa.RecordBatch.from_arrays([keys, batch.column("doc_id").take(pa.array(rows)), places, before, after], ["key", "doc_id", "place", "before", "after"])


def _common(column: pa.Array, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of words that the contexts in rows ``x`` and ``y`` share from their start."""
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    words = np.frombuffer(column.buffers()[2], np.uint32, len(column) * WINDOW, start).reshape(-1, WINDOW)
    same = (words[x] == words[y]) & (words[x] != 0)
    return np.where(same.all(axis=1), WINDOW, same.argmin(axis=1))


def _matches(batches):
    """How far the match of each sorted entry with others goes. Neighbouring entries of
    one text are a run; all of them are compared with the entry before the run and the one
    after it. The last run of a batch waits for the next batch. The first and the last run
    of a partition lack a neighbour, so their entries are given back whole in ``edge``."""
    held, done = [], 0
    for batch in chain(batches, (None,)):
        rows = [b for b in (*held, batch) if b]
        if not rows:
            continue
        columns = pa.concat_batches(rows).columns
        key, doc, place = (c.to_numpy() for c in columns[:3])
        first = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]), [True])))
        run = np.repeat(np.arange(len(first) - 1), np.diff(first))
        end = len(key) if batch is None else first[-2]
        own = np.arange(done, end)
        left, right = np.zeros((2, len(own)), np.int64)
        alone = np.zeros(len(own), bool)
        for other in (first[run[own]] - 1, first[run[own] + 1]):
            beyond = (other < 0) | (other >= len(key))
            alone |= beyond
            there = np.flatnonzero(~beyond)
            there = there[key[other[there]] == key[own[there]]]
            for side, column in ((left, columns[3]), (right, columns[4])):
                side[there] = np.maximum(side[there], _common(column, own[there], other[there]))
        edge = pa.StructArray.from_arrays([columns[k].slice(done, len(own)) for k in (0, 3, 4)], ["key", "before", "after"], mask=pa.array(~alone))
        yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in (doc[own], place[own], place[own] - left, place[own] + RUN + right)), edge], ["doc_id", "place", "first_word", "end_word", "edge"])
        done = min(end, 1)
        held = [pa.RecordBatch.from_arrays([c.slice(end - done) for c in columns], rows[0].schema.names)]


def _joined(batches, least: int):
    """Passages of each text. What the comparisons of one entry found is put together, and
    where that is no passage by itself, it is dropped: parts of different origin that only
    touch aren't a repeated passage. The others are joined where they overlap or touch."""
    word = (1 << 40) - 1
    for batch in batches:
        rows = _list_rows(batch.column("spans")) << 40
        place, low, high = (rows + x.to_numpy() for x in batch.column("spans").flatten().flatten())
        order = np.argsort(place, kind="stable")
        entry = np.flatnonzero(np.diff(place[order], prepend=-1))
        low, high = np.minimum.reduceat(low[order], entry), np.maximum.reduceat(high[order], entry)
        whole = high - low >= min(least, RUN + WINDOW)
        low, high = low[whole], high[whole]
        if not len(low):
            continue
        order = np.argsort(low)
        low, high = low[order], np.maximum.accumulate(high[order])
        apart = np.flatnonzero(low[1:] > high[:-1])
        low, high = low[np.append(0, apart + 1)], high[np.append(apart, len(high) - 1)]
        low, high = low[high - low >= least], high[high - low >= least]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(low >> 40)), pa.array(low & word), pa.array(high & word)], ["doc_id", "first_word", "end_word"])


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of ``least`` words or more (50 at least) that other texts of ``docs``
    (``doc_id``, ``text``) hold too.

    Returns ``doc_id, first_word, end_word`` by word number, end exclusive; passages that
    overlap or touch are one. Words are parted by ASCII blanks, A-Z count as a-z. Null,
    empty and shorter texts have none, and neither has a passage repeated only within one
    text. Rows with a null ``doc_id`` are left out; repeated ids count as one text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    entries = written(docs.mapInArrow(_entries, "key long, doc_id long, place long"), "entries")
    # Written, so that the join below can split the entries of a key that very many texts hold.
    shared = written(entries.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key"), "shared")
    held = entries.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("entries"))
    contexts = written(docs.join(held, "doc_id").mapInArrow(_contexts, "key long, doc_id long, place long, before binary, after binary"), "suffixes")
    found = "doc_id long, place long, first_word long, end_word long, edge struct<key:long,before:binary,after:binary>"
    spans = None
    for order in (("key", "after", "before", "doc_id", "place"), ("key", "before", "after", "doc_id", "place")):
        inside = written(contexts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches, found), "matches")
        # A few entries of each partition, which meet those of the partitions beside it here.
        edges = inside.where("edge is not null").select("edge.key", "doc_id", "place", "edge.before", "edge.after").repartition(1).sortWithinPartitions(*order)
        own = inside.drop("edge").union(edges.mapInArrow(_matches, found).drop("edge"))
        spans = own if spans is None else spans.union(own)
    return (spans.groupBy("doc_id").agg(F.collect_list(F.struct("place", "first_word", "end_word")).alias("spans"))
            .mapInArrow(lambda batches: _joined(batches, least), "doc_id long, first_word long, end_word long"))
