"""Session construction and output-folder resolution."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tidemark job relies on: UTC timestamps, adaptive execution (runtime
# broadcast decisions and skewed-partition splitting) and Arrow for the grouped
# pandas stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size shuffle partitions by bytes rather than by core count, so a large run keeps
    # partitions that fit executor memory and a small one does not fan out needlessly.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches handed to the grouped pandas stages stay bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their durable outputs (ledgers, logs, quarantine tables, stream
    checkpoints) and lineage cuts below this folder so that they survive the loss of
    any executor. On a cluster the setting is required. A single-machine session
    (``local`` master) without one gets a fresh folder on that machine, which is then
    the shared folder of its only executor.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back, so that a
    job using it in several branches computes it once and a lost executor does not
    recompute its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run of ``job``: ``out_dir`` when given, else a fresh folder below
    the shared folder (never reused, so no run overwrites another)."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
