"""Portfolio jobs: tree loading, holdings, valuation, flattening, listings, per-node
risk with a nested report, and per-instrument metric records.

Documents are parsed once per job and kept for the level-by-level expansion of
:func:`tidemark.sources.portfolios.node_variants`; per-symbol risk comes from the tick
series and is joined to holdings by symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import portfolio as pf
from tidemark.operators import risk
from tidemark.operators.bars import last_prices
from tidemark.operators.series import tick_series
from tidemark.session import materialize, output_dir
from tidemark.sources import instruments as inst
from tidemark.sources import portfolios as src
from tidemark.tables import read_table


def _tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(parsed documents, node variants). The parsed documents are written once to the
    shared folder because each expansion level reads them again."""
    docs = materialize(src.documents(read_table(spark, data_dir, "portfolio_docs")))
    return docs, src.node_variants(docs)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick series, written once: volatility and drawdown both read it."""
    s = tick_series(read_table(spark, data_dir, "ticks"), previous={"prev_price": F.col("price")})
    return materialize(s.select("symbol", "ts", "seq", "price", "rn", "prev_price"))


def symbol_risk(series: DataFrame) -> DataFrame:
    """Per symbol of a tick series: volatility = sample deviation of price/previous - 1,
    drawdown = minimum of price / running maximum - 1."""
    vol = risk.volatility(risk.tick_returns(series), ["symbol"])
    dd = risk.max_drawdown(series).withColumnRenamed("max_drawdown", "drawdown")
    return vol.join(dd, "symbol", "full")


def portfolio_tree_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per node of every portfolio tree. Writes the node table and a one-row
    count of skipped (unparseable) documents below ``out_dir``."""
    folder = output_dir(spark, "portfolio_tree_load", out_dir)
    docs, variants = _tree(spark, data_dir)
    src.nodes(variants).write.mode("overwrite").parquet(f"{folder}/nodes")
    docs.agg(F.count_if(F.col("doc").isNull()).alias("skipped_documents")) \
        .write.mode("overwrite").parquet(f"{folder}/skipped")
    return spark.read.parquet(f"{folder}/nodes")


def portfolio_holdings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per position entry of every node. Writes the holdings table."""
    folder = output_dir(spark, "portfolio_holdings", out_dir)
    _, variants = _tree(spark, data_dir)
    src.holdings(variants).write.mode("overwrite").parquet(f"{folder}/holdings")
    return spark.read.parquet(f"{folder}/holdings")


def position_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holding valued at quantity times its own price."""
    _, variants = _tree(spark, data_dir)
    return src.holdings(variants).select("doc_id", "path", "ordinal", "symbol", "value")


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's own value and its value including all descendants."""
    _, variants = _tree(spark, data_dir)
    return pf.node_values(src.nodes(variants), src.holdings(variants))


def portfolio_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's subtree at the latest tick prices beside its value at the positions'
    own prices."""
    _, variants = _tree(spark, data_dir)
    return pf.marked_values(src.nodes(variants), src.holdings(variants), last_prices(read_table(spark, data_dir, "ticks")))


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position under each node (the node itself included), with the path of the
    node that holds it."""
    _, variants = _tree(spark, data_dir)
    return pf.flatten(src.holdings(variants))


def portfolio_tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree listed depth-first with each node's depth and rank."""
    _, variants = _tree(spark, data_dir)
    return pf.depth_first(src.nodes(variants))


def attach_position_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holding with its value and its symbol's volatility and drawdown."""
    _, variants = _tree(spark, data_dir)
    metrics = symbol_risk(_series(spark, data_dir))
    h = pf.with_risk(src.holdings(variants), metrics)
    return h.select("doc_id", "path", "ordinal", "symbol", "value", "volatility", "drawdown")


def portfolio_risk_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per node over its direct holdings: total value, value-weighted volatility and worst
    drawdown. Writes one nested JSON report per portfolio listing every child, and a
    count of skipped documents, below ``out_dir``."""
    folder = output_dir(spark, "portfolio_risk_report", out_dir)
    docs, variants = _tree(spark, data_dir)
    nodes = src.nodes(variants)
    metrics = symbol_risk(_series(spark, data_dir))
    held = pf.with_risk(src.holdings(variants), metrics)
    held.write.mode("overwrite").parquet(f"{folder}/positions")
    held = spark.read.parquet(f"{folder}/positions")
    report = pf.direct_risk(nodes, held)
    report.write.mode("overwrite").parquet(f"{folder}/nodes")
    report = spark.read.parquet(f"{folder}/nodes")
    max_depth = report.agg(F.max(F.size("path"))).first()[0] or 0
    pf.nested_report(report, held, max_depth).write.mode("overwrite").parquet(f"{folder}/documents")
    docs.agg(F.count_if(F.col("doc").isNull()).alias("skipped_documents")) \
        .write.mode("overwrite").parquet(f"{folder}/skipped")
    return report


def instrument_metrics(spark: SparkSession, data_dir: str,
                       extra: dict[str, Column] | None = None) -> DataFrame:
    """Per instrument of a known type: value (its own price), volatility of tick returns,
    beta against the benchmark ETF (returns paired by ordinal) and maximum drawdown.
    ``extra`` adds named aggregate columns over the symbol's returns (column ``ret``)."""
    instruments = read_table(spark, data_dir, "instruments")
    valid = instruments.where(inst.known_type("type")).select("symbol", "type", F.col("price").alias("value"))
    s = _series(spark, data_dir)
    r = risk.tick_returns(s)
    aggs = [F.stddev_samp("ret").alias("volatility")]
    for name, c in (extra or {}).items():
        aggs.append(c.alias(name))
    per_symbol = r.groupBy("symbol").agg(*aggs)
    dd = risk.max_drawdown(s)
    bench = risk.benchmark_symbol(s, instruments)
    b = risk.beta(risk.paired_returns(r, bench, include_benchmark=True)).select("symbol", "beta")
    out = valid.join(per_symbol, "symbol", "left").join(b, "symbol", "left").join(dd, "symbol", "left")
    return out.select("symbol", "type", "value", "volatility", "beta", "max_drawdown",
                      *[F.col(n) for n in (extra or {})])


def custom_metric(spark: SparkSession, data_dir: str, metrics: dict[str, Column] | None = None) -> DataFrame:
    """The instrument metric record with user-supplied aggregates over each symbol's tick
    returns ``ret`` added. Without ``metrics``, adds the worst single-tick return and
    the share of ticks that rose, as an example of the hook."""
    if metrics is None:
        metrics = {"worst_return": F.min("ret"),
                   "up_share": F.avg(F.when(F.col("ret").isNotNull(), (F.col("ret") > 0).cast("double")))}
    return instrument_metrics(spark, data_dir, extra=metrics)
