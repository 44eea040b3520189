"""Small hand-built tables in the shapes the jobs read, written as a data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

SCHEMAS = {
    "ticks": "symbol string, ts timestamp, seq long, price double, volume double, received_at timestamp",
    "daily_closes": "ticker string, trade_date date, close double",
    "instruments": "symbol string, type string, price double, sector string, issuer string, maturity date",
    "accounts": "account_id long, owner string, strategy string, params string, initial_cash double, "
                "opened_at timestamp",
    "order_audit": "log_seq long, order_id long, account_id long, event string, logged_at timestamp, "
                   "ts timestamp, strategy string, symbol string, action string, qty double, price double, "
                   "reason string",
    "vendor_quotes": "msg_id long, format string, received_at timestamp, body string",
    "portfolio_docs": "doc_id long, received_at timestamp, body string",
}

T0 = dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def tick_rows(symbol: str, prices: list, start_seq: int = 1, step: float = 1.0) -> list[tuple]:
    """Ticks of one symbol, one per ``step`` seconds, arriving 10 ms after their time."""
    return [(symbol, at(i * step), start_seq + i, None if p is None else float(p), 1.0, at(i * step + 0.01))
            for i, p in enumerate(prices)]


def data_folder(spark, **tables: list[tuple]) -> str:
    """Write each named table (rows in the column order of :data:`SCHEMAS`) under a new
    folder and return it. Tables not given are written empty."""
    folder = tempfile.mkdtemp(prefix="tidemark-data-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
