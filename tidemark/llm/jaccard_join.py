"""Near-copies by the Jaccard similarity of word shingles, found exactly.

Two texts are linked when their shingle sets overlap by at least ``similarity``. Were
the shingles of every text sorted by one order that holds for all texts, linked texts
would share one of their first ``n - ceil(similarity * n) + 1`` shingles. That holds
under any order, so candidates must pass it under two: shingles found in many texts come
last in both, and a different hash breaks the ties in each. What the two prefixes show of
the overlap bounds it from above, and only pairs that can still reach the threshold have
their whole sets compared.

Groups are never expanded into all pairs. Texts with equal sets are one class from the
start; every text is compared first with the plainest text of each group that it shares
a prefix shingle with, and only texts that this leaves in different components are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import written
from tidemark.llm.words import mix, shingle_sets, small_batches, text_words

#: The table of frequent shingles has 2**24 bits: 2 MB whatever the corpus holds.
FREQUENT_BITS = 24
_TALLY_SHINGLES = 2_000_000
_ORDERS = (0x1F3D5B79, 0x2E4C6A88)


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in small_batches(batches):
        yield from zip(batch.column(0).to_pylist(), shingle_sets(text_words(batch.column(1), fold_case=True), words))


def _digest(found: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that stand for a whole set."""
    return tuple(int(mix(found, salt).sum(dtype=np.uint64).view(np.int64)) for salt in (3, 5))


def frequent_shingles(docs: DataFrame, words: int, least: int = 8) -> np.ndarray:
    """Bits of the shingles that many different texts hold. Tasks count what they read
    and send on only what they met in more than one text, so single shingles are never
    shuffled. The bits only steer the sort orders: a wrong one costs time, no link."""

    def tally(batches):
        held, seen, size = [], set(), 0

        def counted():
            values, counts = np.unique(np.concatenate(held) >> np.uint64(64 - FREQUENT_BITS), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_arrays([pa.array(values[often].astype(np.int64)), pa.array(counts[often])], ["bit", "n"])

        for _, found in _sets(batches, words):
            if len(found) and (key := _digest(found)) not in seen:
                seen.add(key)
                held.append(np.unique(found))
                size += len(found)
                if size >= _TALLY_SHINGLES:
                    yield counted()
                    held, seen, size = [], set(), 0
        if held:
            yield counted()

    often = (docs.mapInArrow(tally, "bit long, n long").groupBy("bit").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("bits")))
    table = np.zeros(1 << (FREQUENT_BITS - 3), np.uint8)
    for row in often.toLocalIterator():
        table[row.byte] = row.bits
    return table


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n, d1, d2`` and the prefixes of every text under both orders."""
    table = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))

    def profile(batches):
        rows = []
        for key, found in _sets(batches, words):
            n = len(found)
            bit = (found >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64)
            often = (table.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(np.uint64) << np.uint64(63)
            first, second = (np.sort(mix(found, salt) >> np.uint64(1) | often)[:n + (-n * percent // 100) + 1 if n else 0] for salt in _ORDERS)
            rows.append((key, n, *_digest(found), (first ^ np.uint64(1 << 63)).view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            if len(rows) == 2000:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())))],
                                          ["doc_id", "n", "d1", "d2", "first", "second"])

    return docs.mapInArrow(profile, "doc_id long, n long, d1 long, d2 long, first array<long>, second array<int>")


def _linked(pairs: DataFrame, texts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that reach the similarity, judged by the prefixes in ``texts``
    first and by the whole sets of what is left."""
    for s in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("n", "first", "second"))), s)
    # Both prefixes are whole up to the smaller of their last shingles: what one of them
    # holds up to there and the other doesn't is no part of the overlap.
    pairs = pairs.withColumn("upto", F.least(F.element_at("first_a", -1), F.element_at("first_b", -1)))
    rest = [F.col(f"n_{s}") - F.size(F.filter(f"first_{s}", lambda v: v <= F.col("upto"))) for s in "ab"]
    most = F.size(F.array_intersect("first_a", "first_b")) + F.least(*rest)
    could = written(pairs.where(F.arrays_overlap("second_a", "second_b") & (most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))))
                    .select("a", "b"), "candidates")

    def whole(batches):
        for batch in small_batches(batches):
            found = shingle_sets(text_words(batch.column(1), fold_case=True), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "shingles"])

    def compare(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(common * (100 + percent) >= percent * (len(x) + len(y)))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    wanted = could.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = written(docs.join(wanted, "doc_id", "left_semi").mapInArrow(whole, "doc_id long, shingles binary"), "shingles")
    for s in "ab":
        could = could.join(sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}")), s)
    return written(could.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long"), "links")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-copies among ``docs`` (``doc_id`` long, ``text``; other columns are
    ignored).

    Two texts are linked when 100 * shared shingles >= ``percent`` * all shingles of the
    two; A-Z count as a-z. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to, the row's own included.
    A text with fewer than ``words`` words is one shingle. Null, empty and blank texts
    have none and stay alone. Rows that share a ``doc_id`` share their component; a null
    ``doc_id`` gives a null component unless an equal text has an id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(_profiles(docs, words, percent), "profiles")
    same = ["n", "d1", "d2"]
    classes = written(profiles.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")
    texts = written(profiles.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", *same], "left_semi")
                    .select("doc_id", "n", "first", "second"), "texts")

    # The plainest text of a group has the fewest rare shingles: near-copies of one text
    # resemble it more than each other. Ties go by a hash, the same in every group.
    plain = F.shiftleft(F.size(F.filter("first", lambda v: v < 0)).cast("long"), 40) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    tokens = texts.select("doc_id", "n", plain.alias("plain"), F.posexplode("first").alias("place", "token"))
    groups = (tokens.groupBy("token").agg(F.min_by("doc_id", "plain").alias("hub"), F.min_by("n", "plain").alias("hub_n"),
                                          F.min_by("place", "plain").alias("hub_place"), F.count("*").alias("size")).where("size > 1"))
    members = written(tokens.drop("plain").join(groups, "token").where("doc_id != hub"), "members")

    # The first shingle that two linked texts share is early enough in both for what
    # follows it to make up the overlap; later shared ones needn't be looked at again.
    def early(n, place, other_n, other_place):
        n, place, other_n, other_place = map(F.col, (n, place, other_n, other_place))
        return F.least(n - place, other_n - other_place) * (100 + percent) >= percent * (n + other_n)

    star = members.where(early("n", "place", "hub_n", "hub_place")).select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    links = _linked(star, texts, docs, words, percent)

    # Pairs without the hub, in groups where it left more than one component.
    parts = connected_components(links)
    apart = members.where("size > 2").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "token", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("part"))
    mixed = apart.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    apart = written(apart.join(mixed, "token", "left_semi"), "apart")
    a, b = (apart.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "place", "part"))) for s in "ab")
    others = (a.join(b, "token").where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("part_a") != F.col("part_b"))
                                      & early("n_a", "place_a", "n_b", "place_b"))
              .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    links = links.union(_linked(others, texts, docs, words, percent))

    found = classes.join(connected_components(links).withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *same, F.coalesce("component", "class_id").alias("component_id"))
    return profiles.select("doc_id", *same).join(found, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
