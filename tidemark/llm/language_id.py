"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of
their vectors, each rotated by its place in the run; a text is the sum over its runs, and
a language the sum over its sample texts. Vectors of unlike runs are nearly orthogonal,
so the cosine between a text and a language tells how far they use the same runs.

Accented letters count as the plain letter followed by its mark, other scripts spread
over the same symbols, and everything between letters is one gap.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols: the gap, a-z, and five for marks.
SYMBOLS = 32
RUN = 3
DIMENSIONS = 1024
#: Sample texts per language that profiles are learned from, on average.
FIT_ROWS = 2000
_RUNS = SYMBOLS**RUN
_PIECE = 1 << 20
_ROWS = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.flatnonzero(letters)
    table[codes] = 1 + codes * 2654435761 % 2**32 % (SYMBOLS - 1)
    table[97:123] = np.arange(1, 27)
    marks = np.arange(0x300, 0x370)
    table[marks] = 27 + marks % 5
    return table


@lru_cache(maxsize=1)
def run_vectors() -> np.ndarray:
    """Vector of every run: the product of its letters' rotated vectors. A byte an entry
    keeps the table at 32 MB in each worker."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS)).astype(np.int8)
    vectors = letters
    for _ in range(RUN - 1):
        vectors = (np.roll(vectors, 1, axis=1)[:, None, :] * letters[None, :, :]).reshape(-1, DIMENSIONS)
    vectors[0] = 0  # three gaps are no run
    return vectors


def _count_runs(text: str, counts: np.ndarray) -> None:
    """Add the runs of ``text`` to ``counts``."""
    tail = np.zeros(1, np.uint8)
    for at in range(0, len(text), _PIECE):
        piece = text[at:at + _PIECE].lower()
        if not piece.isascii():
            piece = unicodedata.normalize("NFD", piece)
        codes = _symbols()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate((tail, codes, np.zeros(int(at + _PIECE >= len(text)), np.uint8)))
        codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) != 0))].astype(np.int64)
        runs = codes[:-2] * SYMBOLS**2 + codes[1:-1] * SYMBOLS + codes[2:]
        if len(runs):
            counts += np.bincount(runs, minlength=_RUNS).astype(np.float32)
        tail = codes[-2:].astype(np.uint8)


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of some texts, and how many different runs each has: none without a letter."""
    counts = np.zeros((len(texts), _RUNS), np.float32)
    for k, text in enumerate(texts):
        _count_runs(text or "", counts[k])
    used = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, used]
    vectors = counts @ run_vectors()[used].astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), np.count_nonzero(counts[:, used > 0], axis=1)


def _vectors(column: pa.Array):
    for at in range(0, len(column), _ROWS):
        yield at, *text_vectors(column.slice(at, _ROWS).to_pylist())


def learn_profiles(samples: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """Unit profile of every language in ``samples`` (``text``, ``lang``).

    Languages with more than ``fit_rows`` different texts are sampled down to about that
    many by a hash of the text, so that fitting stays the same small job however many rows
    have a label. Copies of a text count once. Rows without text or language teach nothing."""
    samples = samples.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row.lang: row.n for row in samples.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_rows / n)))) if sizes else None
    if share is None:
        return {}
    chosen = samples.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for at, vectors, _ in _vectors(batch.column(0)):
                for lang in set(langs[at:at + _ROWS]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[at:at + _ROWS] == lang].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.astype(np.float32).tobytes() for v in sums.values()])], ["lang", "total"])

    profiles: dict[str, np.ndarray] = {}
    for row in chosen.repartition(16).mapInArrow(add_up, "lang string, total binary").toLocalIterator():
        profiles[row.lang] = profiles.get(row.lang, 0) + np.frombuffer(row.total, np.float32)
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(profiles.items())}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of every text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id, lang_pred, score, n_runs``: the language with the largest cosine, that
    cosine, from 0 to 1, and the number of different letter runs that it rests on. A null text, one without a letter, or no profile to compare with
    gives ``und`` and 0. Texts count whole; equal cosines go to the first name."""
    names = list(profiles)
    table = np.stack([profiles[x] for x in names]) if names else np.zeros((0, DIMENSIONS), np.float32)

    def predict(batches):
        for batch in batches:
            for at, vectors, runs in _vectors(batch.column(1)):
                found = runs > 0
                cosines = vectors @ table.T if names else np.zeros((len(found), 1))
                best = cosines.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, _ROWS),
                     pa.array([names[b] if ok and names else UNKNOWN for b, ok in zip(best, found)], pa.string()),
                     pa.array(np.where(found, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)), pa.array(runs, pa.int64())],
                    ["doc_id", "lang_pred", "score", "n_runs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, n_runs long")
