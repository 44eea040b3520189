"""A live account on the tick stream: cash and equity after every tick.

One account trades all symbols, so its balances depend on every tick before. Each
micro-batch is worked out like a backtest: signals in blocks per symbol, then running sums
over all of them, split by time, so neither a busy symbol nor the account itself sits in
one task. Between batches only the last few prices and the position of each symbol and
the account's totals are kept.

A batch ends with one record in the log. Only what the log names counts, and a batch that
it names is not run again, so a stopped stream goes on with the same account and each tick
has one row.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import units, valid_price
from tidemark.operators import strategies as strat
from tidemark.operators.series import blocked, density_buckets, running_totals
from tidemark.session import materialize

_ROWS = "seq long, received_at timestamp, symbol string, trades long, cash double, equity double, batch long, run string"
_STATE = "symbol string, place int, price double, held long, batch long, run string"
#: Cash and holdings are kept in whole price units.
_LOG = "batch long, run string, cash long, holdings long"


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{path}/log")


def _of_run(spark: SparkSession, path: str, schema: str, record) -> DataFrame:
    """What one logged run wrote; nothing before the first."""
    if record.run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where((F.col("batch") == record.batch) & (F.col("run") == record.run))


def account_rows(spark: SparkSession, path: str) -> DataFrame:
    """The account after every tick so far: ``seq, received_at, symbol, trades, cash, equity``."""
    done = _log(spark, path).where("run is not null").select("batch", "run")
    return spark.read.schema(_ROWS).parquet(f"{path}/rows").join(done, ["batch", "run"], "left_semi").drop("batch", "run")


def _balances(ticks: DataFrame, before: DataFrame, cash: int, holdings: int, rules, decimals: int) -> DataFrame:
    """Ticks in arrival order with the account after each, in whole price units. The last
    prices of earlier batches (``before``) come first and trade nothing."""
    start = ticks.agg(F.min("received_at").alias("received_at"))
    old = before.crossJoin(F.broadcast(start)).select("symbol", "received_at", F.col("place").cast("long").alias("seq"), "price", F.lit(0).alias("fresh"), "held")
    rows = old.unionByName(ticks.select("symbol", "received_at", "seq", "price", F.lit(1).alias("fresh"), F.lit(0).cast("long").alias("held")))
    order, own = ["received_at", "fresh", "seq"], F.col("fresh") == 1
    rows = running_totals(density_buckets(rows, ["symbol"], "received_at"), ["symbol"], order, "_bucket", count="rn").drop("_bucket")
    wide = strat.signal_columns(rows, rules, decimals)
    sizes = [F.col(f"sig_{k}") * F.lit(int(rule.qty)) for k, rule in enumerate(rules)]
    b = blocked(wide.select(*rows.columns, sum(sizes).cast("long").alias("_dq"), sum((s != 0).cast("long") for s in sizes).alias("trades")), halo=1)
    p, earlier = units("price", decimals), F.coalesce(b.lag(units("price", decimals)), F.lit(0))
    d = b.finish(b.select("*", p.alias("_p"), earlier.alias("_p0"))).withColumn("_dq", F.when(own, F.col("_dq")).otherwise(F.col("held")))
    d = density_buckets(materialize(d), ["symbol"], "received_at")
    d = running_totals(d, ["symbol"], order, "_bucket", sums={"position": "_dq"}).drop("_bucket")
    gained = F.when(own, F.col("position") * F.col("_p") - (F.col("position") - F.col("_dq")) * F.col("_p0")).otherwise(0)
    d = materialize(d.withColumn("_gained", gained).withColumn("_spent", F.when(own, F.col("_dq") * F.col("_p")).otherwise(0)))
    d = running_totals(density_buckets(d, [], "received_at"), [], order, "_bucket", sums={"_held": "_gained", "_paid": "_spent"})
    return d.select("symbol", "received_at", "seq", "price", "fresh", "rn", "position", "trades", (F.lit(cash) - F.col("_paid")).alias("cash"), (F.lit(holdings) + F.col("_held")).alias("holdings"))


def follow_account(stream: DataFrame, path: str, checkpoint: str, cash: float = 100_000.0, rules=strat.FEED_STRATEGIES,
                   decimals: int = strat.PRICE_SCALE) -> StreamingQuery:
    """Trade ``rules`` on a tick stream with one account and write it down after every tick
    below ``path`` (see :func:`account_rows`), until the source is drained.

    Ticks are taken batch by batch and within one by ``(received_at, seq)``, those without a
    valid price and replays left out, however late. Orders fill at their tick's price; short
    positions and debt are allowed. Order sizes are whole units."""
    spark, unit = stream.sparkSession, 10**decimals
    keep = max(rule.halo for rule in rules)
    try:
        _log(spark, path).isEmpty()
    except AnalysisException:
        spark.createDataFrame([(-1, None, round(cash * unit), 0)], _LOG).coalesce(1).write.parquet(f"{path}/log")

    def step(batch: DataFrame, number: int) -> None:
        log = _log(spark, path)
        last = log.orderBy(F.desc("batch")).first()
        if last.batch >= number:
            return
        ticks = batch.where(valid_price("price")).select("symbol", "received_at", "seq", "price").dropDuplicates(["seq"])
        if last.run is not None:
            # A replay arrived at the same time as its tick, so only rows from then on matter.
            since = ticks.agg(F.min("received_at")).first()[0]
            known = account_rows(spark, path).where(F.col("received_at") >= F.lit(since)).select("seq")
            ticks = ticks.join(known, "seq", "left_anti")
        ticks = materialize(ticks)
        if ticks.isEmpty():
            return
        run = uuid.uuid4().hex
        mark = [F.lit(number).cast("long").alias("batch"), F.lit(run).alias("run")]
        after = materialize(_balances(ticks, _of_run(spark, f"{path}/state", _STATE, last), last.cash, last.holdings, rules, decimals))
        after.where("fresh = 1").select("seq", "received_at", "symbol", "trades", (F.col("cash") / float(unit)).alias("cash"),
                                        ((F.col("cash") + F.col("holdings")) / float(unit)).alias("equity"), *mark).write.mode("append").parquet(f"{path}/rows")
        newest = after.withColumn("_back", F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("rn")))).where(F.col("_back") <= keep)
        newest = newest.select("symbol", (-F.col("_back")).alias("place"), "price", F.when(F.col("_back") == 1, F.col("position")).otherwise(0).alias("held"), *mark)
        newest.write.mode("append").parquet(f"{path}/state")
        end = after.orderBy(F.desc("received_at"), F.desc("fresh"), F.desc("seq")).first()
        spark.createDataFrame([(number, run, end.cash, end.holdings)], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")

    return stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
