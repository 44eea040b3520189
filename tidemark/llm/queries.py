"""Corpus jobs over a folder of Parquet tables, each a function ``(spark, data_dir)``.

They run the operators of this package over whole tables and give digests of what they
return, keyed by ``doc_id`` or ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language_id import identify_languages, learn_profiles
from tidemark.llm.licenses import find_licenses
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import KINDS, find_personal_data
from tidemark.llm.quality_rules import judge
from tidemark.llm.suffix_dedup import repeated_passages
from tidemark.llm.vector_links import linked_vectors
from tidemark.llm.warc import read_archives, write_archives
from tidemark.llm.whitening import whiten
from tidemark.session import output_dir
from tidemark.tables import read_table


def turn_weights() -> Column:
    """3, 1, 2 and again 3, for sources in code point order."""
    return F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("rank") % 3 + 1).cast("int"))


def mix_by_turn_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, by source weights of 3, 1
    and 2 in turn and at most two repeats: what each document gives."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), turn_weights())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many spans the strict patterns find of each
    kind, a digest of those, and all spans with what the trained field adds."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept, with its source as the host."""
    return judge(read_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90% common three-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole, in part or edited."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them; the
    other quarter is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that two or more documents hold."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as compressed WARC archives below the shared folder and list the
    records that reading them back gives."""
    path = output_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents: the line, the licence family and how sure it is."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), least=0.9)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding. ``deviation`` is null where
    it doesn't fit 64 bits, which takes some ten million different vectors."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=4).withColumn("deviation", F.col("deviation").try_cast("long"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector by id, against all others."""
    return hard_negatives(embeddings, embeddings.where("vec_id % 100 = 0"), positives=5, negatives=5, share=80)
