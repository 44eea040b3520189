"""Portfolio roll-ups over node and holding rows keyed by ``(doc_id, path)``.

Subtree totals use path prefixes: a node's own sum is attributed to each of its
ancestors (the prefixes of its path) and summed per prefix, a partial aggregation
over node-level rows that never gathers a tree in one place. Direct-holding risk
joins each holding to its symbol's metrics, a table bounded by the symbol universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div


def prefixes(path: str | Column = "path") -> Column:
    """All prefixes of a path, the empty one and the path itself included."""
    p = F.col(path) if isinstance(path, str) else path
    return F.transform(F.sequence(F.lit(0), F.size(p)), lambda j: F.slice(p, 1, j))


def node_values(nodes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per node: own_value = sum of its direct holdings, total_value = sum over its
    subtree. A holding's value is quantity x price with a missing factor counted as 0;
    an empty node is worth 0."""
    v = F.coalesce(F.col("quantity"), F.lit(0.0)) * F.coalesce(F.col("price"), F.lit(0.0))
    own = holdings.groupBy("doc_id", "path").agg(F.sum(v).alias("own_value"))
    sub = (own.select("doc_id", F.explode(prefixes("path")).alias("path"), "own_value")
           .groupBy("doc_id", "path").agg(F.sum("own_value").alias("total_value")))
    out = nodes.select("doc_id", "path", "name").join(own, ["doc_id", "path"], "left") \
        .join(sub, ["doc_id", "path"], "left")
    return out.select("doc_id", "path", "name", F.coalesce("own_value", F.lit(0.0)).alias("own_value"),
                      F.coalesce("total_value", F.lit(0.0)).alias("total_value"))


def marked_values(nodes: DataFrame, holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per node over its subtree: ``book_value`` at the positions' own prices,
    ``market_value`` at ``prices`` (symbol, last_price) where there is one, their difference
    ``pnl`` and ``unpriced``, the positions without a market price. A missing quantity or
    price counts as 0."""
    at = lambda price: F.sum(F.coalesce("quantity", F.lit(0.0)) * F.coalesce(price, F.lit(0.0)))
    own = holdings.join(prices, "symbol", "left").groupBy("doc_id", "path").agg(
        at(F.col("price")).alias("book_value"), at(F.coalesce("last_price", "price")).alias("market_value"),
        F.count_if(F.col("last_price").isNull()).alias("unpriced"))
    sums = ("book_value", "market_value", "unpriced")
    sub = own.withColumn("path", F.explode(prefixes("path"))).groupBy("doc_id", "path").agg(*(F.sum(c).alias(c) for c in sums))
    book, market = (F.coalesce(c, F.lit(0.0)) for c in sums[:2])
    return nodes.select("doc_id", "path", "name").join(sub, ["doc_id", "path"], "left").select(
        "doc_id", "path", "name", book.alias("book_value"), market.alias("market_value"), (market - book).alias("pnl"),
        F.coalesce("unpriced", F.lit(0)).cast("long").alias("unpriced"))


def flatten(holdings: DataFrame) -> DataFrame:
    """Every holding repeated under each of its ancestors (its own node included):
    ``path`` is the ancestor, ``holder_path`` the node holding the position."""
    return holdings.select("doc_id", F.explode(prefixes("path")).alias("_anc"), F.col("path").alias("holder_path"),
                           "ordinal", "symbol", "quantity", "price").withColumnRenamed("_anc", "path")


def depth_first(nodes: DataFrame) -> DataFrame:
    """Each node's 0-based rank in a parent-before-children, children-in-order walk of
    its document: the rank of its path in lexicographic order. The window is per
    document, whose size is bounded by one stored body."""
    w = Window.partitionBy("doc_id").orderBy("path")
    return nodes.select("doc_id", "path", "depth", "name",
                        (F.row_number().over(w) - 1).cast("long").alias("position"))


def with_risk(holdings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Holdings with their symbol's ``volatility`` and ``drawdown`` (NULL when the symbol
    has no series)."""
    return holdings.join(metrics, "symbol", "left")


def direct_risk(nodes: DataFrame, risky_holdings: DataFrame) -> DataFrame:
    """Per node over its direct holdings: total_value (0 if none), value-weighted mean
    volatility (0 with no holdings, NULL if any holding lacks a volatility) and the
    worst drawdown (0 with none)."""
    agg = risky_holdings.groupBy("doc_id", "path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("_tv"),
        F.sum(F.col("volatility") * F.col("value")).alias("_wv"),
        F.count_if(F.col("volatility").isNull()).alias("_nv"),
        F.min("drawdown").alias("_dd"))
    d = nodes.select("doc_id", "path", "name").join(agg, ["doc_id", "path"], "left")
    has = F.coalesce(F.col("_n"), F.lit(0)) > 0
    vol = F.when(~has, F.lit(0.0)).when(F.col("_nv") > 0, F.lit(None)).otherwise(safe_div("_wv", "_tv"))
    return d.select("doc_id", "path", "name", F.when(has, F.col("_tv")).otherwise(F.lit(0.0)).alias("total_value"),
                    vol.cast("double").alias("aggregate_volatility"),
                    F.when(has, F.col("_dd")).otherwise(F.lit(0.0)).alias("max_drawdown"))


def nested_report(report: DataFrame, positions: DataFrame, max_depth: int) -> DataFrame:
    """One JSON document per portfolio: each node's metrics, its positions and all its
    children, nested. Built bottom-up one level at a time: the children of a level
    are gathered per parent (in child order) and spliced into the parent's JSON text,
    so only one node's direct children are gathered at a time.

    ``report`` has doc_id, path, name, total_value, aggregate_volatility, max_drawdown;
    ``positions`` has doc_id, path, ordinal, symbol, value, volatility, drawdown."""
    pos = positions.groupBy("doc_id", "path").agg(F.sort_array(F.collect_list(F.struct(
        "ordinal", "symbol", "value", "volatility", "drawdown"))).alias("_pos"))
    base = report.join(pos, ["doc_id", "path"], "left").select(
        "doc_id", "path", F.size("path").alias("_depth"),
        F.to_json(F.struct("name", "total_value", "aggregate_volatility", "max_drawdown",
                           F.transform(F.coalesce("_pos", F.array().cast(pos.schema["_pos"].dataType)),
                                       lambda p: p.dropFields("ordinal")).alias("positions"))).alias("_head"))
    # "_head" is a closed JSON object; children are added by reopening its last brace.
    children = None
    for depth in range(max_depth, -1, -1):
        level = base.where(F.col("_depth") == depth)
        if children is not None:
            level = level.join(children, ["doc_id", "path"], "left")
            kids = F.concat(F.lit('"sub_portfolios":['), F.coalesce("_kids", F.lit("")), F.lit("]"))
        else:
            kids = F.lit('"sub_portfolios":[]')
        doc = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(","), kids, F.lit("}"))
        level = level.select("doc_id", "path", doc.alias("_doc"))
        if depth == 0:
            return level.select("doc_id", F.col("_doc").alias("report"))
        children = level.groupBy("doc_id", F.slice("path", 1, depth - 1).alias("path")).agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.element_at("path", -1).alias("i"),
                                                                          "_doc"))),
                                     lambda x: x["_doc"]), ",").alias("_kids"))
    raise AssertionError("unreachable")
