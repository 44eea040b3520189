"""A training corpus from raw documents, in five stages.

Each stage is a function ``(spark, docs, data_dir)`` that returns what it keeps of
``docs``, with the columns of the ``documents`` table. ``run`` applies them in turn and
writes every result as Parquet to the session's shared folder, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.queries import turn_weights
from tidemark.llm.tables import written
from tidemark.tables import read_table

#: Cosine below which a long text resembles none of the languages. Shorter texts have lower
#: cosines with their own language too, and up to so many different letter runs tell nothing.
LEAST_LIKENESS = 0.25
TOO_FEW_RUNS = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language that the
    corpus has labels for. Texts too short to judge stay."""
    found = identify_languages(docs, learn_profiles(docs))
    least = LEAST_LIKENESS * (1 - TOO_FEW_RUNS / F.col("n_runs"))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("doc_id").distinct()
    return docs.join(known, "doc_id", "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies: five-word
    shingles, 80% in common."""
    first = jaccard_components(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, edited ones included."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind in brackets in the place of personal data."""
    return mask_personal_data(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources to their weights: documents taken into the mix, with ``repeats``, how
    often each is to be read."""
    repeats = mix_sources(docs, turn_weights()).where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    return docs.join(repeats, "doc_id").select(*docs.columns, "repeats")


STAGES = [
    ("language", keep_known_languages),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("personal-data", mask_private_spans),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
