"""Benchmark items that leaked into training texts, also when edited.

Rare runs of words seed the search: where a text and an item share one, the words around
it are aligned with the item by Smith-Waterman, which allows for replaced, added and
dropped words. What counts is how many items have a run, not how many texts: those of an
edited copy are also in all whole copies. A run of four words that many items have, such
as a phrase that questions begin with, is split by the words after it: eight words have to
agree there, or sixteen if many items have those too.

Texts are scanned once for the items' runs with a 2 MB table of bits; only texts that
share a seed are read again for their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import PUNCTUATION, Words, ngrams, small_batches, text_words

#: Lengths of seeds; the longer ones stand in for shorter ones that over ``RARE_ITEMS`` have.
SEED_WORDS = (4, 8, 16)
RARE_ITEMS = 8
#: An alignment earns this much at least, or the whole of a shorter item.
LEAST_WORDS = 8
_BITS = 24
_CELLS = 1 << 20


def _rows_of(first: np.ndarray, count: int) -> np.ndarray:
    """Row of every word position."""
    return np.searchsorted(first, np.arange(count), "right") - 1


def _words(column: pa.Array) -> Words:
    return text_words(pc.utf8_lower(column), blank=PUNCTUATION)


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in the row of every run of ``size`` words."""
    grams = ngrams(words.hashes, size)
    rows = _rows_of(words.first, len(grams))
    inside = np.arange(len(grams)) + size <= words.first[rows + 1] if len(grams) else np.zeros(0, bool)
    return grams[inside], rows[inside], (np.arange(len(grams)) - words.first[rows])[inside]


def _item_runs(batches):
    for batch in batches:
        words = _words(batch.column(1))
        for size in SEED_WORDS:
            grams, rows, places = _runs(words, size)
            longest = (np.diff(words.first)[rows][:, None] >= np.array(SEED_WORDS)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(grams.view(np.int64)), pa.array(places), pa.array(np.full(len(rows), size)), pa.array(np.array(SEED_WORDS)[longest - 1])],
                ["item_id", "seed", "item_at", "words", "longest"])


def _seeds(items: DataFrame) -> DataFrame:
    """``item_id, seed, item_at``: at every place of an item the shortest run that few items
    have, or the longest that the item has room for."""
    runs = written(items.mapInArrow(_item_runs, "item_id long, seed long, item_at long, words long, longest long").distinct(), "item-runs")
    few = runs.groupBy("seed").agg(F.count_distinct("item_id").alias("items")).where(F.col("items") <= RARE_ITEMS).select("seed", F.lit(True).alias("few"))
    fit = runs.join(few, "seed", "left").where("few or words = longest")
    return fit.groupBy("item_id", "item_at").agg(F.min_by("seed", "words").alias("seed")).select("item_id", "seed", "item_at")


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of every text with its item, and where in the text the best
    alignment ends. A shared word earns 1; a replaced, added or dropped one costs 1."""
    width, depth = max(map(len, texts)), max(map(len, items))
    text, item = np.zeros((len(texts), width), np.uint64), np.ones((len(texts), depth), np.uint64)
    for k, (t, i) in enumerate(zip(texts, items)):
        text[k, :len(t)], item[k, :len(i)] = t | np.uint64(2), i | np.uint64(2)
    steps = np.arange(width + 1, dtype=np.int32)
    score, best, ends = np.zeros((len(texts), width + 1), np.int32), np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for j in range(depth):
        new = np.maximum(score - 1, 0)
        np.maximum(new[:, 1:], score[:, :-1] + np.where(text == item[:, j:j + 1], 1, -1), out=new[:, 1:])
        score = (np.maximum.accumulate(new + steps, axis=1) - steps).astype(np.int32)
        top = score.max(axis=1)
        better = top > best
        ends[better] = score[better].argmax(axis=1)
        best = np.maximum(best, top)
    return best, ends


def _aligned(batches, least: float):
    """Score windows of texts against their items; keep those that reach ``least``."""
    for batch in batches:
        texts, items = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(k)] for k in ("words", "item_words"))
        low = batch.column("low").to_numpy()
        order = np.argsort([len(x) for x in texts])
        at = 0
        while at < len(order):
            some = order[at:at + 256]
            some = some[:max(1, _CELLS // max(1, len(texts[some[-1]])))]
            at += len(some)
            best, ends = align([texts[k] for k in some], [items[k] for k in some])
            sizes = np.array([len(items[k]) for k in some])
            scores = best / sizes
            good = np.flatnonzero((scores >= least) & (best >= np.minimum(sizes, LEAST_WORDS)))
            if len(good):
                chosen = some[good]
                # From its end backwards, the same alignment ends at its first word.
                _, back = align([texts[k][:e][::-1] for k, e in zip(chosen, ends[good])], [items[k][::-1] for k in chosen])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(chosen)), batch.column("item_id").take(pa.array(chosen)), pa.array(scores[good]),
                     pa.array(low[chosen] + ends[good] - back), pa.array(low[chosen] + ends[good])], ["doc_id", "item_id", "score", "first_word", "end_word"])


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """Items of a benchmark (``item_id``, ``text``) found in ``docs`` (``doc_id``, ``text``).

    Returns one row per text and item: ``doc_id, item_id, score``, the alignment score
    over the item's number of words, from ``least`` to 1, and ``first_word, end_word``,
    the best passage by word number. Words are runs of letters and digits without case.
    Null and empty texts match nothing, and so do items under four words: so short a
    phrase proves no leak. Repeated rows give one row. A text that shares with an item
    only separate phrases of under eight words, each found in over eight items, isn't
    compared with it."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    runs = written(_seeds(items), "item-seeds")
    bits = runs.select(F.shiftrightunsigned("seed", 64 - _BITS).alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("bits"))
    table = np.zeros(1 << (_BITS - 3), np.uint8)
    for row in bits.toLocalIterator():
        table[row.byte] = row.bits
    table = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches):
        for batch in small_batches(batches):
            words = _words(batch.column(1))
            grams, rows, places = (np.concatenate(x) for x in zip(*(_runs(words, size) for size in SEED_WORDS)))
            bit = (grams >> np.uint64(64 - _BITS)).astype(np.int64)
            hit = (table.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[hit])), pa.array(grams[hit].view(np.int64)), pa.array(places[hit])], ["doc_id", "seed", "at"])

    found = docs.mapInArrow(scan, "doc_id long, seed long, at long").join(runs, "seed")
    lengths = items.mapInArrow(_whole_words, "item_id long, item_words binary").dropDuplicates(["item_id"]).withColumn("size", (F.length("item_words") / 8).cast("long"))
    lengths = written(lengths.where(F.col("size") >= SEED_WORDS[0]), "item-words")

    # An item's seeds in one copy lie on about one diagonal; each stretch of diagonals as
    # long as the item makes one window.
    shift = F.col("at") - F.col("item_at")
    windows = (found.join(lengths.select("item_id", "size"), "item_id")
               .groupBy("doc_id", "item_id", "size", F.floor(shift / F.col("size")).alias("stretch"))
               .agg(F.min(shift).alias("low"), F.max(shift).alias("high"))
               .select("doc_id", F.struct("item_id", F.greatest(F.lit(0), F.col("low") - F.ceil(F.col("size") / 4)).cast("long").alias("low"),
                                          (F.col("high") + F.ceil(F.col("size") * 5 / 4)).cast("long").alias("high")).alias("window"))
               .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))

    def cut(batches):
        for batch in small_batches(batches):
            words = _words(batch.column("text"))
            rows = []
            for key, spans, low, high in zip(batch.column("doc_id").to_pylist(), batch.column("windows").to_pylist(), words.first[:-1], words.first[1:]):
                own = words.hashes[low:high]
                rows += [(key, x["item_id"], x["low"], own[x["low"]:x["high"]].tobytes()) for x in spans]
                if len(rows) > 5000:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "item_id", "low", "words"])

    passages = docs.join(windows, "doc_id").mapInArrow(cut, "doc_id long, item_id long, low long, words binary").where("length(words) > 0")
    scored = passages.join(lengths.drop("size"), "item_id").mapInArrow(
        lambda batches: _aligned(batches, least), "doc_id long, item_id long, score double, first_word long, end_word long")
    return scored.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("score", "first_word", "end_word"), F.struct("score", -F.col("first_word"))).alias("best")).select(
        "doc_id", "item_id", "best.*")


def _whole_words(batches):
    for batch in batches:
        words = _words(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())],
                                         ["item_id", "item_words"])
