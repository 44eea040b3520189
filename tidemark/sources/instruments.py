"""Instrument master and account parameter checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null
from tidemark.functions.parse import json_object
from tidemark.sources.csv_cells import read_cells
from tidemark.sources.files import number, strict

#: Instrument types the library accepts, exactly as written.
INSTRUMENT_TYPES = ("Stock", "Bond", "ETF")

UNKNOWN_TYPE = "Unknown instrument type"


def known_type(type_: str | Column = "type") -> Column:
    """True when the type is exactly one of :data:`INSTRUMENT_TYPES` (NULL is false)."""
    c = F.col(type_) if isinstance(type_, str) else type_
    return F.coalesce(c.isin(*INSTRUMENT_TYPES), F.lit(False))


def classify(instruments: DataFrame) -> DataFrame:
    """Every instrument with ``valid``, ``error`` and a ``maturity`` kept for bonds only."""
    ok = known_type("type")
    return instruments.select(
        "*", ok.alias("valid"), F.when(~ok, F.lit(UNKNOWN_TYPE)).alias("error"),
        F.when(F.col("type") == "Bond", F.col("maturity")).alias("_maturity"),
    ).drop("maturity").withColumnRenamed("_maturity", "maturity")


def read_instruments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Instrument master files in CSV, columns bound by the header of each file: symbol, type,
    price, sector, issuer, maturity (for bonds only) and ``valid``. Texts stay as written,
    line breaks in quotes included; empty fields are NULL. A price or date that does not
    parse fails the read."""
    raw = read_cells(spark, path, ("symbol", "type", "price", "sector", "issuer", "maturity"))
    maturity = strict(F.col("maturity").try_cast("date"), F.col("maturity"), "date")
    typed = raw.withColumn("price", nan_to_null(number(F.col("price")))).withColumn("maturity", maturity)
    return classify(typed).select("symbol", "type", "price", "sector", "issuer", "maturity", "valid")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where("valid").select("symbol", "type", "price", "sector", "issuer", "maturity")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("valid")).select("symbol", "type", "price", "sector", "issuer", "error")


def _number(entries: Column, key: str) -> tuple[Column, Column]:
    """(present, value) for one parameter key: the value as a double, NULL when absent
    or not numeric; present when the key is there with a non-null JSON value."""
    raw = entries[key]
    present = raw.isNotNull() & ~F.is_variant_null(raw)
    return present, F.try_variant_get(raw, "$", "double")


def strategy_params(accounts: DataFrame) -> DataFrame:
    """Each account's ``params`` JSON read as ``window``, ``k``, ``qty`` and ``fee`` with
    a ``valid`` flag. Invalid: params that is not a JSON object; a present value that
    is not a number; ``window`` not a whole number >= 2; ``k`` or ``qty`` <= 0; ``fee``
    < 0. A zero is an error, never a request for a default; unknown keys are ignored."""
    obj = json_object("params")
    d = accounts.select("account_id", "strategy", obj.alias("_o"))
    checks = []
    cols = {}
    for key in ("window", "k", "qty", "fee"):
        present, value = _number(F.col("_o"), key)
        cols[key] = value
        malformed = present & value.isNull()
        if key == "window":
            bad = (value < 2) | (value != F.floor(value))
        elif key == "fee":
            bad = value < 0
        else:
            bad = value <= 0
        checks.append(malformed | F.coalesce(bad, F.lit(False)))
    invalid = F.col("_o").isNull()
    for c in checks:
        invalid = invalid | c
    w = cols["window"]
    return d.select(
        "account_id", "strategy",
        F.when(w == F.floor(w), w.cast("int")).alias("window"),
        cols["k"].alias("k"), cols["qty"].alias("qty"), cols["fee"].alias("fee"),
        (~invalid).alias("valid"))
