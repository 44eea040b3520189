"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns ``a``, ``b``).

    Returns ``node, component`` for the nodes that occur in a link. Every pass gives a
    node the smallest label of its neighbours and then that label's own label, which
    doubles the distance covered; labels are written after each pass, so the plan stays
    short. Null ends are ignored; links may repeat, loop or run both ways."""
    ways = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("w"))
    ways = written(ways.select("w.*").where("node is not null and other is not null").distinct(), "links")
    labels = written(ways.groupBy("node").agg(F.min("other").alias("m"))
                     .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (ways.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = written(closer.join(jump, "via", "left").select(
            "node", "old", F.least("via", "far").alias("component")), "labels")
        labels = moved.drop("old")
        if moved.where("component != old").isEmpty():
            return labels
