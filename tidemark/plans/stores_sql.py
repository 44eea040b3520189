"""Reference SQL (DuckDB dialect) for the file jobs in :mod:`tidemark.plans.stores`."""

WRITE_TICKS_CSV_SQL = """
SELECT symbol, ts, price FROM (SELECT DISTINCT ON (seq) * FROM ticks)
"""

WRITE_PRICE_STORE_SQL = """
SELECT DISTINCT ticker, trade_date, close FROM daily_closes
"""

PRICE_STORE_INGEST_SQL = """
SELECT replace(ticker, '.', '-') AS ticker, trade_date, CASE WHEN CAST(close AS VARCHAR) <> 'nan' THEN close END AS close
FROM (SELECT DISTINCT ON (ticker, trade_date) * FROM daily_closes)
"""

DAILY_BARS_FROM_TICKS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, sum(volume) FILTER (WHERE CAST(volume AS VARCHAR) <> 'nan') AS volume, count(*) AS n
FROM t GROUP BY symbol, CAST(ts AS DATE)
"""
