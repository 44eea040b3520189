"""Reference SQL (DuckDB dialect) for the tick backtests in :mod:`tidemark.plans.backtests`."""

from tidemark.plans.ticks_sql import FEED_SIGNALS, TICK_SERIES, W, _zscore_cte

BACKTEST_TICKS_SQL = FEED_SIGNALS + """
SELECT seq, rank, symbol, qty AS dq, price,
       sum(qty) OVER (PARTITION BY symbol ORDER BY ts, seq, rank ROWS UNBOUNDED PRECEDING) AS position,
       100000.0 - sum(qty * price) OVER (ORDER BY ts, seq, rank ROWS UNBOUNDED PRECEDING) AS cash
FROM fs
"""

FEED_BACKTEST_ALERTS_SQL = FEED_SIGNALS + """
, p AS (SELECT symbol, sum(qty) AS pos FROM fs GROUP BY symbol)
SELECT 100000.0 - sum(qty * price) AS cash, count(*) AS trades, count(*) AS log_lines,
       count(*) FILTER (WHERE abs(qty) * price >= 5000) AS alerts,
       (SELECT map_from_entries(list((symbol, pos))) FROM p) AS positions
FROM fs
"""

# Positions at the latest price of every symbol, summed per tick across the account.
EQUITY_CURVE_SQL = TICK_SERIES + _zscore_cte(5) + f"""
, o AS (
  SELECT *, CASE WHEN ready AND num < 0 AND num * num >= disp THEN 10.0
                 WHEN ready AND num > 0 AND num * num >= disp THEN -10.0 ELSE 0.0 END AS dq,
         lag(price) {W}) AS p_prev
  FROM zs
), q AS (
  SELECT *, sum(dq) {W} ROWS UNBOUNDED PRECEDING) AS pos FROM o
), e AS (
  SELECT seq, ts, 100000.0 - sum(dq * price) OVER (ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS cash,
         sum(pos * price - (pos - dq) * coalesce(p_prev, 0)) OVER (ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS held
  FROM q
)
SELECT seq, ts, cash, cash + held AS equity FROM e
"""

_FOUR = TICK_SERIES + _zscore_cte(5) + f"""
, c AS (
  SELECT *, CASE WHEN rn > 3 THEN max(price) {W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS high,
            CASE WHEN rn > 3 THEN min(price) {W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS low,
            least(rn, 5) * p AS np5, sum(p) {W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sp5,
            lag(price, 2) {W}) AS prev2
  FROM zs
), sig AS (
  SELECT 'mean_reversion' AS strategy, symbol, seq, ts, price, rn,
         CASE WHEN np5 < sp5 THEN 1 WHEN np5 > sp5 THEN -1 ELSE 0 END AS signal FROM c
  UNION ALL
  SELECT 'momentum', symbol, seq, ts, price, rn,
         CASE WHEN rn >= 4 AND price > prev2 THEN 1 WHEN rn >= 4 AND price < prev2 THEN -1 ELSE 0 END FROM c
  UNION ALL
  SELECT 'zscore_reversion', symbol, seq, ts, price, rn,
         CASE WHEN ready AND num < 0 AND num * num >= disp THEN 1
              WHEN ready AND num > 0 AND num * num >= disp THEN -1 ELSE 0 END FROM c
  UNION ALL
  SELECT 'channel_breakout', symbol, seq, ts, price, rn,
         CASE WHEN price > high THEN 1 WHEN price < low THEN -1 ELSE 0 END FROM c
)
"""

COMPARE_STRATEGIES_SQL = _FOUR + """
, lp AS (SELECT symbol, arg_max(price, rn) AS last_price FROM s GROUP BY symbol),
a AS (
  SELECT strategy, symbol, count(*) FILTER (WHERE signal <> 0) AS trades, sum(signal * 10.0) AS position,
         -sum(signal * 10.0 * price) AS cash
  FROM sig GROUP BY strategy, symbol
)
SELECT strategy, a.symbol, trades, position, cash, cash + position * last_price AS value,
       cash + position * last_price AS pnl
FROM a JOIN lp USING (symbol)
"""

TICK_BACKTEST_REPORT_SQL = _FOUR + """
, b AS (
  SELECT *, signal * 10 AS dq,
         sum(signal * 10) OVER (PARTITION BY strategy, symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS position,
         -sum(signal * 10 * p) OVER (PARTITION BY strategy, symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS cash_c
  FROM (SELECT sig.*, CAST(round(price * 100) AS BIGINT) AS p FROM sig) WHERE strategy IN ('mean_reversion', 'momentum')
), e AS (SELECT *, cash_c + position * p AS equity_c FROM b),
r AS (
  SELECT *, coalesce(equity_c / nullif(lag(equity_c) OVER (PARTITION BY strategy, symbol ORDER BY rn), 0) - 1, 0) AS r
  FROM e
), v AS (
  SELECT *, product(1 + r) OVER (PARTITION BY strategy, symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS val FROM r
), k AS (
  SELECT *, max(val) OVER (PARTITION BY strategy, symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS peak FROM v
), q AS (SELECT strategy, symbol, quantile_cont(r, 0.05) AS var_95 FROM r GROUP BY ALL)
SELECT k.strategy, k.symbol, count(*) FILTER (WHERE signal <> 0) AS trades,
       CAST(arg_max(position, rn) AS DOUBLE) AS final_position,
       arg_max(cash_c, rn) / 100.0 AS final_cash, arg_max(val, rn) - 1 AS total_return,
       avg(r) / nullif(stddev_samp(r), 0) AS sharpe,
       coalesce(max((peak - val) / nullif(peak, 0)), 0) AS max_drawdown, any_value(var_95) AS var_95,
       avg(CASE WHEN r <= var_95 THEN r END) AS es_95
FROM k JOIN q USING (strategy, symbol) GROUP BY k.strategy, k.symbol
"""

TICK_BACKTEST_LEDGER_SQL = _FOUR + """
SELECT strategy, symbol, seq, CASE WHEN signal > 0 THEN 'BUY' ELSE 'SELL' END AS action, 10.0 AS qty, price, 'FILLED' AS status
FROM sig WHERE signal <> 0 AND strategy IN ('mean_reversion', 'momentum')
"""

STRATEGY_PARAMETER_SWEEP_SQL = TICK_SERIES + """
, w AS (SELECT unnest([5, 10, 20, 50]) AS win), k AS (SELECT unnest([2, 3, 4]) AS k2),
m AS (
  SELECT a.symbol, w.win, a.rn, any_value(a.p) AS p, count(*) AS n, CAST(sum(b.p) AS HUGEINT) AS s, CAST(sum(b.p * b.p) AS HUGEINT) AS q
  FROM s a CROSS JOIN w JOIN s b ON b.symbol = a.symbol AND b.rn BETWEEN a.rn - w.win + 1 AND a.rn GROUP BY ALL
), g AS (
  SELECT symbol, win, k2, rn, p,
         CASE WHEN n = win AND n * q > s * s AND 4 * (n * p - s) * (n * p - s) >= k2 * k2 * (n * q - s * s)
              THEN CASE WHEN n * p < s THEN 1 ELSE -1 END ELSE 0 END AS sig
  FROM m CROSS JOIN k
), r AS (
  SELECT symbol, win, k2, count(*) FILTER (WHERE sig <> 0) AS trades, sum(sig) * 10 AS position,
         10 * (sum(sig) * arg_max(p, rn) - sum(sig * p)) AS cents
  FROM g GROUP BY ALL
)
SELECT symbol, win AS window, k2 / 2 AS k, trades, CAST(position AS DOUBLE) AS position, cents / 100 AS pnl,
       row_number() OVER (PARTITION BY symbol ORDER BY cents DESC, win, k2) = 1 AS best
FROM r
"""
