"""Reference SQL (DuckDB dialect) for the tick jobs in :mod:`tidemark.plans.ticks`.

Each constant states what one job returns, directly from its definition, over views
named after the tables. The tests run both and compare the rows.
"""

# Ticks once per seq with a usable price, numbered per symbol in (ts, seq) order.
TICK_SERIES = """
WITH t AS (
  SELECT DISTINCT ON (seq) symbol, ts, seq, price, volume FROM ticks
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS rn,
         CAST(round(price * 100) AS BIGINT) AS p
  FROM t
)
"""

W = "OVER (PARTITION BY symbol ORDER BY ts, seq"

CLEAN_TICKS_SQL = """
SELECT DISTINCT ON (seq) symbol, ts, seq, CASE WHEN NOT isfinite(price) THEN NULL ELSE price END AS price, volume
FROM ticks
"""

ORDER_TICKS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) symbol, ts, seq FROM ticks)
SELECT symbol, ts, seq, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS rank FROM t
"""

SELECT_SYMBOLS_SQL = """
SELECT symbol, ts, seq, price, volume, received_at FROM ticks
WHERE symbol IN (SELECT symbol FROM instruments WHERE type = 'ETF')
"""

SERIES_FIRST_LAST_SQL = TICK_SERIES + """
SELECT symbol, min_by(ts, rn) AS first_ts, min_by(price, rn) AS first_price,
       max_by(ts, rn) AS last_ts, max_by(price, rn) AS last_price, count(*) AS n
FROM s GROUP BY symbol
"""

TICK_RETURNS_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price, price / lag(price) {W}) - 1 AS ret FROM s
"""

PRICE_CHANGE_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price, price - lag(price, 1) {W}) AS change FROM s
"""

SMA_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price,
       CASE WHEN rn >= 20 THEN avg(price) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma
FROM s
"""

SMA_PARTIAL_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price, avg(price) {W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma FROM s
"""

EXPANDING_MEAN_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price, avg(price) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean FROM s
"""

ROLLING_STD_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price,
       CASE WHEN rn >= 20 THEN stddev_samp(price) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS std
FROM s
"""

# z = (n*P - S) / sqrt(n*Q - S^2) over the last 20 prices in cents.
ROLLING_ZSCORE_SQL = TICK_SERIES + f"""
, m AS (
  SELECT *, 20 * p - sum(p) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS num,
         20 * sum(p * p) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
           - sum(p) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) ^ 2 AS disp
  FROM s
)
SELECT symbol, seq, ts, price, CASE WHEN rn >= 20 AND disp > 0 THEN num / sqrt(disp) END AS z FROM m
"""

PRICE_CHANNEL_SQL = TICK_SERIES + f"""
SELECT symbol, seq, ts, price,
       CASE WHEN rn > 20 THEN max(price) {W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS high,
       CASE WHEN rn > 20 THEN min(price) {W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS low
FROM s
"""

_RET = TICK_SERIES + f""", r AS (SELECT *, price / lag(price) {W}) - 1 AS ret FROM s)
"""

ROLLING_VOLATILITY_SQL = _RET + f"""
SELECT symbol, seq, ts, price,
       CASE WHEN rn >= 21 THEN stddev_samp(ret) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol
FROM r
"""

ROLLING_SHARPE_SQL = _RET + f"""
SELECT symbol, seq, ts, price,
       CASE WHEN rn >= 21 THEN avg(ret) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
            / nullif(stddev_samp(ret) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) * sqrt(252) END AS sharpe
FROM r
"""

ROLLING_METRICS_REPORT_SQL = _RET + f"""
SELECT symbol, seq, ts, price, ret,
       CASE WHEN rn >= 20 THEN avg(price) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_ma,
       CASE WHEN rn >= 20 THEN stddev_samp(price) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_std,
       CASE WHEN rn >= 21 THEN avg(ret) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
            / nullif(stddev_samp(ret) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) * sqrt(252) END
         AS rolling_sharpe
FROM r
"""

DRAWDOWN_SQL = TICK_SERIES + f"""
, k AS (SELECT *, max(price) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s)
SELECT symbol, seq, ts, price, peak, price / peak - 1 AS dd_below, (peak - price) / peak AS dd_from_peak FROM k
"""

MEAN_REVERSION_SIGNAL_SQL = TICK_SERIES + f"""
, m AS (SELECT *, least(rn, 5) * p AS np, sum(p) {W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sp FROM s)
SELECT symbol, seq, ts, price, CASE WHEN np < sp THEN 1 WHEN np > sp THEN -1 ELSE 0 END AS signal FROM m
"""

MOMENTUM_SIGNAL_SQL = TICK_SERIES + f"""
, m AS (SELECT *, lag(price, 2) {W}) AS prev FROM s)
SELECT symbol, seq, ts, price,
       CASE WHEN rn >= 4 AND price > prev THEN 1 WHEN rn >= 4 AND price < prev THEN -1 ELSE 0 END AS signal
FROM m
"""

_EXPANDING = TICK_SERIES + f"""
, m AS (SELECT *, rn * p AS np, sum(p) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sp FROM s)
"""

EXPANDING_MEAN_REVERSION_SQL = _EXPANDING + """
SELECT symbol, seq, ts, price, CASE WHEN np < sp THEN 1 WHEN np > sp THEN -1 ELSE 0 END AS signal FROM m
"""

EXPANDING_MEAN_TREND_SQL = _EXPANDING + """
SELECT symbol, seq, ts, price, CASE WHEN np > sp THEN 1 WHEN np < sp THEN -1 ELSE 0 END AS signal FROM m
"""

WINDOWED_MEAN_TREND_SQL = TICK_SERIES + f"""
, m AS (SELECT *, 20 * p AS np, sum(p) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sp FROM s)
SELECT symbol, seq, ts, price,
       CASE WHEN rn < 20 THEN 0 WHEN np > sp THEN 1 WHEN np < sp THEN -1 ELSE 0 END AS signal FROM m
"""


def _zscore_cte(n: int) -> str:
    return f"""
, z AS (
  SELECT *, {n} * p - sum(p) {W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS num,
         {n} * sum(p * p) {W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
           - sum(p) {W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) ^ 2 AS disp
  FROM s
), zs AS (
  SELECT *, CASE WHEN rn >= {n} AND disp > 0 THEN num / sqrt(disp) END AS z, rn >= {n} AND disp > 0 AS ready FROM z
)
"""


ZSCORE_REVERSION_SQL = TICK_SERIES + _zscore_cte(20) + """
, g AS (
  SELECT *, CASE WHEN ready AND num < 0 AND num * num >= 4 * disp THEN 1
                 WHEN ready AND num > 0 AND num * num >= 4 * disp THEN -1 ELSE 0 END AS signal FROM zs
)
SELECT symbol, seq, ts, price, z, signal,
       CASE WHEN signal = 1 THEN printf('MeanReversion z=%.2f <= -2.0', z)
            WHEN signal = -1 THEN printf('MeanReversion z=%.2f >= 2.0', z) END AS reason
FROM g
"""

CHANNEL_BREAKOUT_SQL = TICK_SERIES + f"""
, c AS (
  SELECT *, CASE WHEN rn > 20 THEN max(price) {W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS high,
            CASE WHEN rn > 20 THEN min(price) {W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS low
  FROM s
), g AS (SELECT *, CASE WHEN price > high THEN 1 WHEN price < low THEN -1 ELSE 0 END AS signal FROM c)
SELECT symbol, seq, ts, price, high, low, signal,
       CASE WHEN signal = 1 THEN printf('Breakout > %.4f', high)
            WHEN signal = -1 THEN printf('Breakdown < %.4f', low) END AS reason
FROM g
"""

MOVING_AVERAGE_SIGNAL_VARIANTS_SQL = TICK_SERIES + f"""
, m AS (
  SELECT *, rn * p AS np_all, sum(p) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sp_all,
         least(rn, 5) * p AS np5, sum(p) {W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sp5
  FROM s
), u AS (
  SELECT seq, 'expanding' AS strategy, symbol, ts, price,
         CASE WHEN np_all < sp_all THEN 1 WHEN np_all > sp_all THEN -1 ELSE 0 END AS signal FROM m
  UNION ALL
  SELECT seq, 'windowed', symbol, ts, price,
         CASE WHEN np5 < sp5 THEN 1 WHEN np5 > sp5 THEN -1 ELSE 0 END FROM m
)
SELECT *, printf('%s %s at %.2f', CASE WHEN signal = 1 THEN 'BUY' ELSE 'SELL' END, symbol, price) AS message
FROM u WHERE signal <> 0
"""

# The feed's two strategies: z-score (5 rows, k = 1, 10 units) then breakout (3 rows, 5 units).
FEED_SIGNALS = TICK_SERIES + _zscore_cte(5) + f"""
, c AS (
  SELECT *, CASE WHEN rn > 3 THEN max(price) {W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS high,
            CASE WHEN rn > 3 THEN min(price) {W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS low
  FROM zs
), sig AS (
  SELECT seq, 'zscore_reversion' AS strategy, 1 AS rank, symbol, ts, price, rn, z,
         CASE WHEN ready AND num < 0 AND num * num >= disp THEN 10.0
              WHEN ready AND num > 0 AND num * num >= disp THEN -10.0 ELSE 0.0 END AS qty
  FROM c
  UNION ALL
  SELECT seq, 'channel_breakout', 2, symbol, ts, price, rn, NULL,
         CASE WHEN price > high THEN 5.0 WHEN price < low THEN -5.0 ELSE 0.0 END
  FROM c
), fs AS (SELECT * FROM sig WHERE qty <> 0)
"""

COMBINE_SIGNALS_SQL = FEED_SIGNALS + """
SELECT seq, strategy, rank, symbol, ts, price, qty FROM fs
"""

SIGNALS_TO_ORDERS_SQL = FEED_SIGNALS + """
SELECT seq, symbol, ts, CASE WHEN qty > 0 THEN 'BUY' ELSE 'SELL' END AS action, qty AS dq, price
FROM fs WHERE strategy = 'zscore_reversion'
"""

_RETURNS = TICK_SERIES + f""", r AS (
  SELECT symbol, rn, price / lag(price) {W}) - 1 AS ret FROM s
), rr AS (SELECT * FROM r WHERE ret IS NOT NULL)
"""

VALUE_AT_RISK_SQL = _RETURNS + """
SELECT symbol, quantile_cont(ret, 0.05) AS var_95 FROM rr GROUP BY symbol
"""

EXPECTED_SHORTFALL_SQL = _RETURNS + """
, v AS (SELECT symbol, quantile_cont(ret, 0.05) AS var_95 FROM rr GROUP BY symbol)
SELECT v.symbol, any_value(var_95) AS var_95, avg(CASE WHEN ret <= var_95 THEN ret END) AS es_95
FROM rr JOIN v USING (symbol) GROUP BY v.symbol
"""

SYMBOL_VOLATILITY_SQL = _RETURNS + """
SELECT symbol, stddev_samp(ret) AS volatility FROM r GROUP BY symbol
"""

MAX_DRAWDOWN_SQL = TICK_SERIES + f"""
, k AS (SELECT *, max(price) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s)
SELECT symbol, min(price / peak - 1) AS max_drawdown FROM k GROUP BY symbol
"""

_BENCH = _RETURNS + """
, b AS (
  SELECT s.symbol AS bench FROM s JOIN instruments i ON i.symbol = s.symbol AND i.type = 'ETF'
  GROUP BY s.symbol ORDER BY count(*) DESC, s.symbol LIMIT 1
), br AS (SELECT rn - 1 AS ordinal, ret AS r_bench FROM rr WHERE symbol = (SELECT bench FROM b)),
pr AS (
  SELECT rr.symbol, rr.rn - 1 AS ordinal, rr.ret AS r, br.r_bench
  FROM rr JOIN br ON br.ordinal = rr.rn - 1 WHERE rr.symbol <> (SELECT bench FROM b)
)
"""

PAIR_WITH_BENCHMARK_SQL = _BENCH + """
SELECT symbol, ordinal, r, r_bench FROM pr
"""

BETA_SQL = _BENCH + """
, syms AS (SELECT DISTINCT symbol FROM s WHERE symbol <> (SELECT bench FROM b))
SELECT syms.symbol, count(pr.ordinal) AS pairs,
       covar_samp(pr.r, pr.r_bench) / nullif(var_samp(pr.r_bench), 0) AS beta
FROM syms LEFT JOIN pr USING (symbol) GROUP BY syms.symbol
"""

CUSTOM_SIGNAL_SQL = TICK_SERIES + f"""
SELECT symbol, ts, seq, price, CAST(coalesce(sign(price - lag(price, 5) {W})), 0) AS INTEGER) AS signal FROM s
"""
