"""Quality rules judged per text and per host.

A text is measured by its length, its symbols, its repeated lines and its repeated
phrases. How often a host's texts break a rule says more about the host than about chance
only if there are enough of them, so the rates are shrunk towards those of all hosts with a
beta prior that is fitted to the hosts themselves. A host whose shrunken rate is too high
loses all its texts.

Everything is a Spark expression; counts are combined per task before they are shuffled,
so a host with a third of all texts costs no more than another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written

#: Rules by name, over the measures of a text.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
}
#: Texts that a prior weighs at most.
MOST_STRENGTH = 1e6


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is worked out once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column) -> Column:
    """Number of words in three-word runs that occur twice or more in ``words``."""

    def covered(places: Column) -> Column:
        # Runs overlap: each adds the words up to the next repeated one, three at most.
        gaps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def places(runs: Column) -> Column:
        same = lambda x, other: F.coalesce(other["run"] == x["run"], F.lit(False))
        ranked = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))
        return _let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, k: same(x, F.get(r, k - 1)) | same(x, F.get(r, k + 1))), lambda x: x["at"])))

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(places(runs), covered))

    runs = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda k: F.xxhash64(F.get(h, k), F.get(h, k + 1), F.get(h, k + 2)))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: F.when(F.size(h) < 3, 0).otherwise(_let(runs(h), count))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``host``) with the measures of every text in place
    of it. Words are parted by ASCII blanks; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    parts = docs.select("doc_id", "host", F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "").alias("words"), text.alias("text"))
    return parts.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def host_rates(broken: DataFrame) -> DataFrame:
    """Shrunken rate of every host (``host``, ``n`` texts) for the rules whose broken
    counts the other columns hold.

    A rule's beta prior has the rate of all texts as its mean. Its strength comes from how
    far the hosts' rates lie apart, weighted by their texts, less what chance alone brings
    about: hosts that differ no more than that are drawn together fully."""
    rules = [c for c in broken.columns if c not in ("host", "n")]
    n = F.col("n").cast("double")
    sums = broken.agg(F.count("*").alias("hosts"), F.sum(n).alias("texts"), F.sum(n * n).alias("squares"),
                      *(f.alias(f"{name}_{rule}") for rule in rules for name, f in (("broken", F.sum(rule)), ("apart", F.sum(F.col(rule) * F.col(rule) / n))))).first()
    columns = []
    for rule in rules:
        mean, strength = 0.0, MOST_STRENGTH
        if sums.texts:
            mean = sums[f"broken_{rule}"] / sums.texts
            apart, chance = sums[f"apart_{rule}"] - sums.texts * mean**2, (sums.hosts - 1) * mean * (1 - mean)
            room = (sums.texts - sums.squares / sums.texts) * mean * (1 - mean) - chance
            # The share of the variance that lies between hosts is 1 / (strength + 1).
            if apart > chance and room > 0:
                strength = min(MOST_STRENGTH, max(1.0, room / (apart - chance) - 1))
        columns.append(((F.col(rule) + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))).alias(rule))
    return broken.select("host", *columns)


def judge(docs: DataFrame, host: str = "source", most: float = 0.8) -> DataFrame:
    """Measures and verdict for every text of ``docs`` (``doc_id``, ``text`` and the column
    named by ``host``).

    Returns ``doc_id``, the measures, ``base_failed`` (too short or repetitive),
    ``host_rate``, the worst shrunken rate of the text's host, and ``kept``: the text
    breaks no rule and its host's rate is at most ``most``. Texts without a host are
    judged as one host; null and blank texts are too short."""
    measured = written(measure(docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))), "measures")
    broken = measured.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(F.expr(test)).alias(rule) for rule, test in RULES.items()))
    rates = host_rates(written(broken, "hosts")).select("host", F.greatest(*RULES).alias("host_rate"))
    base = F.expr(RULES["short"]) | F.expr(RULES["repetitive"])
    return measured.join(rates, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~base & ~F.expr(RULES["symbols"]) & (F.col("host_rate") <= most)).alias("kept"), "host_rate")
