"""Portfolio documents: JSON trees of any depth turned into node and holding rows.

A document body is ``{name, owner?, positions?: [{symbol, quantity, price}],
sub_portfolios?: [<same shape>]}``. A node is identified by ``(doc_id, path)``, where
``path`` is the list of 0-based positions in ``sub_portfolios`` from the root (the root
has the empty path). Missing lists are empty; an owner is never inherited.

Trees are expanded one level at a time: each level is one ``posexplode`` of the
previous level's children, so a node never waits for its whole tree and no task
holds more than one document's children at a time. Each level is written once and both
the next level and the result read it from there, so bodies are parsed once and the time
grows with the depth. The loop ends at the first empty level; the only driver-side work is
that emptiness check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import json_object
from tidemark.session import materialize

_VARIANT_ARRAY = "array<variant>"


def documents(portfolio_docs: DataFrame) -> DataFrame:
    """Documents once per doc_id with the parsed body ``doc`` (NULL when the body is not
    a JSON object)."""
    d = portfolio_docs.dropDuplicates(["doc_id"])
    return d.select("doc_id", "received_at", F.when(json_object("body").isNotNull(),
                                                    F.try_parse_json("body")).alias("doc"))


def _count(arr):
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _node_columns(node: str = "node") -> list:
    n = F.col(node)
    return [
        F.try_variant_get(n, "$.name", "string").alias("name"),
        F.try_variant_get(n, "$.owner", "string").alias("owner"),
        _count(F.try_variant_get(n, "$.positions", _VARIANT_ARRAY)).alias("n_positions"),
        _count(F.try_variant_get(n, "$.sub_portfolios", _VARIANT_ARRAY)).alias("n_children"),
    ]


def node_variants(docs: DataFrame) -> DataFrame:
    """Every node of every parsed document: ``(doc_id, path, node)`` with ``node`` the
    node's VARIANT. Children that are not JSON objects are not nodes."""
    level = materialize(docs.where(F.col("doc").isNotNull()).select(
        "doc_id", F.array().cast("array<int>").alias("path"), F.col("doc").alias("node")))
    levels = [level]
    while True:
        child = level.select("doc_id", "path", F.posexplode(
            F.try_variant_get("node", "$.sub_portfolios", _VARIANT_ARRAY)).alias("_i", "_c"))
        child = materialize(child.where(F.try_variant_get("_c", "$", "map<string,variant>").isNotNull()).select(
            "doc_id", F.concat("path", F.array(F.col("_i").cast("int"))).alias("path"), F.col("_c").alias("node")))
        if child.isEmpty():
            break
        levels.append(child)
        level = child
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def nodes(variants: DataFrame) -> DataFrame:
    """One row per node: doc_id, path, name, owner (as written on that node), depth and
    the counts of direct positions and children."""
    return variants.select("doc_id", "path", *_node_columns(),
                           F.size("path").alias("depth")).select(
        "doc_id", "path", "name", "owner", "depth", "n_positions", "n_children")


def holdings(variants: DataFrame) -> DataFrame:
    """One row per position entry: doc_id, path, ordinal (0-based in the node's list),
    symbol, quantity, price and value = quantity x price (NULL when either is missing).
    Numeric text counts as a number."""
    p = variants.select("doc_id", "path", F.posexplode(
        F.try_variant_get("node", "$.positions", _VARIANT_ARRAY)).alias("ordinal", "_p"))
    q = F.try_variant_get("_p", "$.quantity", "double")
    px = F.try_variant_get("_p", "$.price", "double")
    return p.select("doc_id", "path", F.col("ordinal").cast("int").alias("ordinal"),
                    F.try_variant_get("_p", "$.symbol", "string").alias("symbol"),
                    q.alias("quantity"), px.alias("price"), (q * px).alias("value"))
