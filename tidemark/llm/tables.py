"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared folder and read it back: what
    follows neither recomputes it nor depends on a single executor."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
