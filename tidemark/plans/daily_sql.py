"""Reference SQL (DuckDB dialect) for the daily jobs in :mod:`tidemark.plans.daily`."""

# Closes once per (ticker, trade_date); NaN, NULL or non-positive closes are missing.
DAILY_SERIES = """
WITH d AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date,
         CASE WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN NULL ELSE close END AS close
  FROM daily_closes
)
"""

W = "OVER (PARTITION BY ticker ORDER BY trade_date"

PANEL_SUMMARY_SQL = """
SELECT min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT ticker) AS tickers, count(DISTINCT trade_date) AS trading_days
FROM daily_closes
"""

NORMALIZE_SYMBOLS_SQL = """
SELECT DISTINCT ticker, replace(ticker, '.', '-') AS normalized FROM daily_closes
"""

_RAW_PANEL = """
WITH raw AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date,
         CASE WHEN NOT isfinite(close) THEN NULL ELSE close END AS close
  FROM daily_closes
), grid AS (
  SELECT t.ticker, d.trade_date FROM (SELECT DISTINCT ticker FROM raw) t, (SELECT DISTINCT trade_date FROM raw) d
)
"""

ALIGN_PANEL_SQL = _RAW_PANEL + """
SELECT g.ticker, g.trade_date, r.close FROM grid g LEFT JOIN raw r USING (ticker, trade_date)
"""

BUY_AND_HOLD_SIGNAL_SQL = _RAW_PANEL + """
SELECT g.ticker, g.trade_date, 1 AS signal, r.close
FROM grid g LEFT JOIN raw r USING (ticker, trade_date)
WHERE g.trade_date = (SELECT min(trade_date) FROM raw)
"""

BUY_AND_HOLD_SQL = DAILY_SERIES + """
, grid AS (SELECT t.ticker, x.trade_date FROM (SELECT DISTINCT ticker FROM d) t, (SELECT DISTINCT trade_date FROM d) x),
p AS (SELECT g.ticker, g.trade_date, d.close FROM grid g LEFT JOIN d USING (ticker, trade_date)),
n AS (SELECT count(DISTINCT ticker) AS n, min(trade_date) AS d0 FROM p),
alloc AS (
  SELECT p.ticker, floor(1000000.0 / n.n / p.close) AS shares, p.close
  FROM p, n WHERE p.trade_date = n.d0 AND p.close IS NOT NULL
),
left_cash AS (SELECT 1000000.0 - coalesce(sum(shares * close), 0) AS c FROM alloc),
val AS (
  SELECT p.trade_date, sum(a.shares * coalesce(p.close, 0)) AS v
  FROM p JOIN alloc a USING (ticker) GROUP BY p.trade_date
)
SELECT x.trade_date, c + coalesce(v, 0) AS value, c + coalesce(v, 0) - 1000000.0 AS cum_pnl
FROM (SELECT DISTINCT trade_date FROM p) x LEFT JOIN val USING (trade_date), left_cash
"""

_RSI = DAILY_SERIES + f"""
, u AS (SELECT *, CAST(round(close * 10000) AS BIGINT) AS cu, row_number() {W}) AS rn FROM d),
ch AS (SELECT *, coalesce(cu - lag(cu) {W}), 0) AS dd FROM u),
gl AS (
  SELECT *, sum(greatest(dd, 0)) {W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
            sum(greatest(-dd, 0)) {W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM ch
), r AS (
  SELECT *, CASE WHEN rn >= 14 AND g + l > 0 THEN 100.0 * g / (g + l) END AS rsi,
         CASE WHEN rn >= 14 AND g + l > 0 THEN 100 * g < 30 * (g + l) END AS lo,
         CASE WHEN rn >= 14 AND g + l > 0 THEN 100 * g > 80 * (g + l) END AS hi
  FROM gl
)
"""

RSI_SQL = _RSI + """
SELECT ticker, trade_date, close, rsi FROM r
"""

RSI_SIGNAL_SQL = _RSI + f"""
SELECT ticker, trade_date, close, rsi,
       CASE WHEN lo AND NOT lag(lo) {W}) THEN 1 WHEN hi AND NOT lag(hi) {W}) THEN -1 ELSE 0 END AS signal
FROM r
"""

MA_CROSSOVER_SQL = DAILY_SERIES + f"""
, u AS (SELECT *, CAST(round(close * 10000) AS BIGINT) AS cu FROM d),
m AS (
  SELECT *, count(close) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 AS f20,
            count(close) {W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 AS f50,
            avg(close) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
            avg(close) {W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
            50 * sum(cu) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
            20 * sum(cu) {W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50
  FROM u
)
SELECT ticker, trade_date, close, CASE WHEN f20 THEN a20 END AS sma20, CASE WHEN f50 THEN a50 END AS sma50,
       CASE WHEN f20 AND f50 AND s20 > s50 THEN 1 WHEN f20 AND f50 AND s20 < s50 THEN -1 ELSE 0 END AS signal
FROM m
"""

_BREAKOUT = DAILY_SERIES + f"""
, r AS (SELECT *, close / lag(close) {W}) - 1 AS r FROM d),
v AS (
  SELECT *, CASE WHEN count(r) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                 THEN stddev_samp(r) {W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol
  FROM r
), s AS (SELECT *, CASE WHEN r > vol THEN 1 WHEN r < -vol THEN -1 ELSE 0 END AS signal FROM v)
"""

VOLATILITY_BREAKOUT_SQL = _BREAKOUT + """
SELECT ticker, trade_date, close, signal FROM s
"""

NEXT_BAR_SIGNALS_SQL = _BREAKOUT + f"""
SELECT ticker, trade_date, close, signal, coalesce(lag(signal) {W}), 0) AS trade_signal FROM s
"""

SIGNAL_EVENTS_SQL = _BREAKOUT + """
SELECT ticker, trade_date, CASE WHEN signal = 1 THEN 'BUY' ELSE 'SELL' END AS action FROM s WHERE signal <> 0
"""

CUMULATIVE_RETURN_SQL = DAILY_SERIES + f"""
, r AS (SELECT *, coalesce(close / lag(close) {W}) - 1, 0) AS r FROM d)
SELECT ticker, trade_date, close,
       product(1 + r) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
FROM r
"""

PRICE_INDEX_SQL = DAILY_SERIES + f"""
, v AS (SELECT * FROM d WHERE close IS NOT NULL),
x AS (SELECT *, ln(close / lag(close) {W})) AS x FROM v)
SELECT ticker, trade_date, x, 100 * exp(sum(x) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index
FROM x WHERE x IS NOT NULL
"""

PERFORMANCE_SUMMARY_SQL = DAILY_SERIES + f"""
, v AS (SELECT * FROM d WHERE close IS NOT NULL),
r AS (SELECT *, coalesce(close / lag(close) {W}) - 1, 0) AS r FROM v),
c AS (SELECT *, product(1 + r) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS val FROM r),
k AS (SELECT *, max(val) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM c),
q AS (SELECT ticker, quantile_cont(r, 0.05) AS var_95 FROM r GROUP BY ticker)
SELECT k.ticker, arg_max(val, trade_date) - 1 AS total_return, avg(r) / nullif(stddev_samp(r), 0) AS sharpe,
       max((peak - val) / nullif(peak, 0)) AS max_drawdown, any_value(var_95) AS var_95,
       avg(CASE WHEN r <= var_95 THEN r END) AS es_95
FROM k JOIN q USING (ticker) GROUP BY k.ticker
"""

RETURN_HISTOGRAM_SQL = DAILY_SERIES + f"""
, v AS (SELECT * FROM d WHERE close IS NOT NULL),
r AS (SELECT ticker, close / lag(close) {W}) - 1 AS r FROM v),
rr AS (SELECT * FROM r WHERE r IS NOT NULL),
g AS (
  SELECT ticker, count(*) AS n,
         CASE WHEN min(r) = max(r) THEN min(r) - 0.5 ELSE min(r) END AS lo,
         CASE WHEN min(r) = max(r) THEN max(r) + 0.5 ELSE max(r) END AS hi
  FROM rr GROUP BY ticker
), gw AS (SELECT *, (hi - lo) / 30 AS w FROM g),
b AS (SELECT rr.ticker, least(CAST(floor((r - lo) / w) AS INTEGER) + 1, 30) AS bin FROM rr JOIN gw USING (ticker)),
cnt AS (SELECT ticker, bin, count(*) AS c FROM b GROUP BY ticker, bin),
grid AS (SELECT gw.*, s.bin FROM gw, range(1, 31) s(bin))
SELECT grid.ticker, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS bin_lo, lo + grid.bin * w AS bin_hi,
       coalesce(c, 0) AS count, coalesce(c, 0) / (n * w) AS density
FROM grid LEFT JOIN cnt ON cnt.ticker = grid.ticker AND cnt.bin = grid.bin
"""

# Exponential means by recursion over each ticker's rows: a missing close carries the
# mean and counts a gap; the next close weighs the carried mean by (1 - alpha)^(gap + 1).
_EMA_RECURSION = """
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date,
         CASE WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN NULL ELSE close END AS close
  FROM daily_closes
), s AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM d),
e(ticker, rn, trade_date, close, f, sl, g) AS (
  SELECT ticker, rn, trade_date, close, close, close, 0
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.ticker, s.rn, s.trade_date, s.close,
         CASE WHEN s.close IS NULL THEN e.f WHEN e.f IS NULL THEN s.close
              ELSE (pow(1 - 2.0 / (FAST + 1), e.g + 1) * e.f + 2.0 / (FAST + 1) * s.close)
                   / (pow(1 - 2.0 / (FAST + 1), e.g + 1) + 2.0 / (FAST + 1)) END,
         CASE WHEN s.close IS NULL THEN e.sl WHEN e.sl IS NULL THEN s.close
              ELSE (pow(1 - 2.0 / (SLOW + 1), e.g + 1) * e.sl + 2.0 / (SLOW + 1) * s.close)
                   / (pow(1 - 2.0 / (SLOW + 1), e.g + 1) + 2.0 / (SLOW + 1)) END,
         CASE WHEN s.close IS NULL AND e.f IS NOT NULL THEN e.g + 1 ELSE 0 END
  FROM e JOIN s ON s.ticker = e.ticker AND s.rn = e.rn + 1
)
"""


def _ema_sql(fast: int, slow: int) -> str:
    return _EMA_RECURSION.replace("FAST", str(fast)).replace("SLOW", str(slow))


EMA_SQL = _ema_sql(12, 26) + """
SELECT ticker, trade_date, close, f AS ema FROM e
"""

# The signal line is the EMA of the MACD line, which is never missing once the first
# close has been seen (missing closes carry both means); a second recursion runs it.
_MACD = _ema_sql(12, 26) + """
, l AS (SELECT ticker, rn, trade_date, close, f - sl AS line FROM e),
m(ticker, rn, trade_date, close, line, sig) AS (
  SELECT ticker, rn, trade_date, close, line, line FROM l WHERE rn = 1
  UNION ALL
  SELECT l.ticker, l.rn, l.trade_date, l.close, l.line,
         CASE WHEN l.line IS NULL THEN m.sig WHEN m.sig IS NULL THEN l.line
              ELSE (1 - 2.0 / 10) * m.sig + 2.0 / 10 * l.line END
  FROM m JOIN l ON l.ticker = m.ticker AND l.rn = m.rn + 1
)
"""

MACD_SQL = _MACD + """
SELECT ticker, trade_date, close, line, sig AS signal_line FROM m
"""

MACD_SIGNAL_SQL = _MACD + """
SELECT ticker, trade_date, close, line, sig AS signal_line,
       CASE WHEN line > sig THEN 1 WHEN line < sig THEN -1 ELSE 0 END AS signal FROM m
"""

# Strict broker per ticker by recursion over its valid closes: the previous row's
# volatility-breakout signal trades one share at this row's close; a breach stops the
# ticker with its prior cash and position, valued at the close of the breach row.
BACKTEST_NEXT_BAR_SQL = """
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date,
         CASE WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN NULL ELSE close END AS close
  FROM daily_closes
), r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
  FROM d WHERE close IS NOT NULL
), v AS (
  SELECT *, CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS vol
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, coalesce(lag(CASE WHEN r > vol THEN 1 WHEN r < -vol THEN -1 ELSE 0 END)
                     OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS act
  FROM v
), k(ticker, rn, cash, pos, last, breach, breach_date, stop) AS (
  SELECT ticker, rn, 1000000.0::DOUBLE, 0.0::DOUBLE, close, NULL::VARCHAR, NULL::DATE, false FROM s WHERE rn = 1
  UNION ALL
  SELECT s.ticker, s.rn,
         CASE WHEN s.act > 0 AND s.close <= k.cash THEN k.cash - s.close
              WHEN s.act < 0 AND k.pos >= 1 THEN k.cash + s.close ELSE k.cash END,
         CASE WHEN s.act > 0 AND s.close <= k.cash THEN k.pos + 1
              WHEN s.act < 0 AND k.pos >= 1 THEN k.pos - 1 ELSE k.pos END,
         s.close,
         CASE WHEN s.act > 0 AND s.close > k.cash THEN 'insufficient cash'
              WHEN s.act < 0 AND k.pos < 1 THEN 'insufficient shares' END,
         CASE WHEN (s.act > 0 AND s.close > k.cash) OR (s.act < 0 AND k.pos < 1) THEN s.trade_date END,
         (s.act > 0 AND s.close > k.cash) OR (s.act < 0 AND k.pos < 1)
  FROM k JOIN s ON s.ticker = k.ticker AND s.rn = k.rn + 1
  WHERE NOT k.stop
)
SELECT ticker, arg_max(pos, rn) AS position, arg_max(cash, rn) AS cash,
       arg_max(cash + pos * last, rn) AS equity, arg_max(breach, rn) AS breach,
       arg_max(breach_date, rn) AS breach_date
FROM k WHERE ticker IN (SELECT ticker FROM s GROUP BY ticker HAVING count(*) >= 2)
GROUP BY ticker
"""

BACKTEST_SUPPLIED_SIGNALS_SQL = """
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, close FROM daily_closes
  WHERE close IS NOT NULL AND isfinite(close) AND close > 0
), s AS (
  SELECT *, row_number() OVER w AS rn, lag(close) OVER w AS prev, lag(close, 2) OVER w AS prev2
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), f AS (
  SELECT ticker, min(trade_date) = (SELECT min(trade_date) FROM d) AS aligned FROM d GROUP BY ticker HAVING count(*) >= 2
), k(ticker, rn, cash, pos, last, breach, breach_date) AS (
  SELECT ticker, rn, 1000.0::DOUBLE, 30.0::DOUBLE, close, NULL::VARCHAR, NULL::DATE FROM s JOIN f USING (ticker) WHERE rn = 1 AND aligned
  UNION ALL
  SELECT ticker, rn, CASE WHEN bad IS NULL THEN cash - act * close ELSE cash END, CASE WHEN bad IS NULL THEN pos + act ELSE pos END,
         close, bad, CASE WHEN bad IS NOT NULL THEN trade_date END
  FROM (
    SELECT *, CASE WHEN act > 0 AND close > cash + 1e-7 THEN 'insufficient cash' WHEN act < 0 AND pos < 1 THEN 'insufficient shares' END AS bad
    FROM (SELECT s.*, k.cash, k.pos, CAST(sign(coalesce(prev2 - prev, 0)) AS INTEGER) AS act
          FROM k JOIN s ON s.ticker = k.ticker AND s.rn = k.rn + 1 WHERE k.breach IS NULL)
  )
), e AS (
  SELECT ticker, arg_max(pos, rn) AS position, arg_max(cash, rn) AS cash, arg_max(cash + pos * last, rn) AS equity,
         max(breach) AS breach, max(breach_date) AS breach_date FROM k GROUP BY ticker
)
SELECT f.ticker, aligned, position, cash, equity, breach, breach_date FROM f LEFT JOIN e ON e.ticker = f.ticker
"""
