"""Mixing sources to target weights, with a cap on how often a text may be repeated.

Every source is given its share of the wanted total by weight. One that would need more
than the allowed repetitions is held at them, and what it can't take goes to the others
by weight, until none is above its cap. A source that is to give 1.4 times its own size
gives all its texts once and a seeded sample of 0.4 times its size again.

The sample is drawn by hash: a text is taken again if its hash lies below a mark, set per
source so that the sizes below it add up to what is wanted. The mark is found from sums
over hash ranges, so no source, however large, is sorted or meets in one task, and a rerun
takes the same texts. Texts that hold a 64th of their source or more are few and would
upset that sum, so they are drawn first and the rest makes up the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.tables import written

#: Words as the corpus jobs count them.
WORD = r"[^\x20\x09-\x0D]+"
_RANGES = 1024
_LARGE = 64
_TRIES = 32


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_to_caps(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``weight``, ``cap``): shares of ``total`` by weight,
    none above its cap. If the caps hold less than ``total``, all are met."""
    held, level = -1, 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        row = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("cap"))).alias("cap"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row.n == held or not row.weight:
            return sources.withColumn("target", F.when(full, F.col("cap")).otherwise(F.col("weight") * F.lit(level)))
        held, level = row.n, max(level, (total - (row.cap or 0.0)) / row.weight)


def _marks(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the draw below which the sizes add up to ``want``: the first of
    1024 ranges of draws that no longer fits whole, then the first draw in it."""
    marks = wanted.select("source_key", "want", F.lit(0).cast("long").alias("mark"))
    for step in (_RANGES, 1):
        sums = (sizes.join(marks, "source_key").withColumn("range", F.floor((F.col("draw") - F.col("mark")) / step))
                .where(F.col("range").between(0, _RANGES - 1)).groupBy("source_key", "want", "mark", "range").agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(W.partitionBy("source_key").orderBy("range"))
        # Of the last draw the half decides, so that the sum errs by half a text at most.
        fits = F.col("upto") - (F.col("size") / 2 if step == 1 else 0) <= F.col("want")
        ends = sums.withColumn("upto", upto).groupBy("source_key").agg(
            F.max(F.when(fits, F.col("upto"))).alias("got"), F.min(F.when(~fits, F.col("range"))).alias("next"))
        marks = written(marks.join(ends, "source_key", "left").select(
            "source_key", (F.col("want") - F.coalesce("got", F.lit(0))).alias("want"),
            (F.col("mark") + F.coalesce("next", F.lit(_RANGES)) * step).alias("mark")), "marks")
    return marks.select("source_key", "mark")


def _large_again(texts: DataFrame) -> DataFrame:
    """Which of each source's large texts are taken once more: ``source_key, given, taken``.

    A source has 64 of them at most. They are gone through in ``_TRIES`` seeded orders, where
    each is taken that brings the sum nearer to their part; the nearest outcome counts."""
    lists = texts.groupBy("source_key").agg(F.collect_list(F.struct("draw", "doc_id", "size")).alias("texts"), (F.first("part") * F.sum("size")).alias("room"))
    name = lambda x: F.struct(x["draw"], x["doc_id"])

    def tried(salt: Column) -> Column:
        order = F.sort_array(F.transform("texts", lambda x: F.struct(F.xxhash64(salt, x["draw"]).alias("order"), x["draw"], x["doc_id"], x["size"])))
        start = F.struct(F.col("room").alias("left"), F.slice(F.transform("texts", name), 1, 0).alias("taken"))
        take = lambda got, x: F.struct((got["left"] - x["size"]).alias("left"), F.concat(got["taken"], F.array(name(x))).alias("taken"))
        return F.aggregate(order, start, lambda got, x: F.when(x["size"] < 2 * got["left"], take(got, x)).otherwise(got),
                           lambda got: F.struct(F.abs(got["left"]).alias("off"), got["left"].alias("left"), got["taken"].alias("taken")))

    best = F.array_min(F.transform(F.sequence(F.lit(1), F.lit(_TRIES)), tried))
    return lists.withColumn("best", best).select("source_key", (F.col("room") - F.col("best.left")).alias("given"), "best.taken")


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each text of ``docs`` (``doc_id``, ``text``, ``source``) goes into a mix
    of ``share`` times all words.

    ``weight`` is an expression over ``source`` and ``rank``, the source's place from 0 in
    code point order, null last; it must be above 0. No source gives more than ``most``
    times its words. Returns one row per input row: ``doc_id, source, size`` (words; 0 for
    null and blank texts), ``source_size``, ``target`` (both of the source), ``repeats``
    and ``taken``, the words that those repeats hold. Taken words come near the target of
    their source, to half its smallest texts. Reruns with one ``seed`` agree."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = written(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size"))
                    .select("*", key.alias("source_key"), F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_RANGES**2)).alias("draw")), "sizes")
    sources = written(sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
                      .withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
                      .select("source_key", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * F.lit(most)).alias("cap")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = fill_to_caps(sources, share * total).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).select(
        "source_key", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("part"))

    sizes = sizes.join(sources, "source_key")
    large = F.col("size") * _LARGE >= F.col("source_size")
    given = _large_again(sizes.where(large & (F.col("size") > 0)))
    wanted = written(sources.join(given, "source_key", "left").select(
        "source_key", "taken", (F.col("part") * F.col("source_size") - F.coalesce("given", F.lit(0))).alias("want")), "wanted")
    marks = wanted.join(_marks(sizes.where(~large).select("source_key", "draw", "size"), wanted), "source_key").select("source_key", "mark", F.col("taken").alias("chosen"))

    again = F.when(large, F.coalesce(F.array_contains("chosen", F.struct("draw", "doc_id")), F.lit(False))).otherwise(F.col("draw") < F.col("mark"))
    repeats = (F.col("whole") + F.when(F.col("part") > 0, again.cast("long")).otherwise(0)).cast("long")
    return sizes.join(marks, "source_key").withColumn("repeats", repeats).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))
