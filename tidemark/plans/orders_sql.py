"""Reference SQL (DuckDB dialect) for the order jobs in :mod:`tidemark.plans.orders`."""

# Orders after the audit replay: effective events, last effective event, validation and
# the signed quantity of standing valid orders.
ORDER_STATES = """
WITH a AS (SELECT DISTINCT ON (log_seq) * FROM order_audit),
e AS (
  SELECT *, event <> coalesce(lag(event) OVER (PARTITION BY order_id ORDER BY log_seq), 'UNDO') AS eff FROM a
), o AS (
  SELECT order_id, arg_min(account_id, log_seq) AS account_id, arg_min(ts, log_seq) AS ts,
         arg_min(symbol, log_seq) AS symbol, arg_min(action, log_seq) AS action, arg_min(qty, log_seq) AS qty,
         arg_min(price, log_seq) AS price,
         count(*) FILTER (WHERE eff) AS effective, arg_max(event, log_seq) AS last_raw,
         count(*) FILTER (WHERE event = 'EXECUTE') AS log_lines
  FROM e GROUP BY order_id
), s AS (
  SELECT *, CASE WHEN effective > 0 THEN last_raw END AS last_event,
         coalesce(effective > 0 AND last_raw = 'EXECUTE', false) AS active,
         CASE WHEN action IS NULL OR action NOT IN ('BUY', 'SELL') THEN 'Invalid action'
              WHEN symbol IS NULL OR symbol = '' THEN 'Symbol is empty'
              WHEN qty IS NULL OR NOT qty > 0 THEN 'Invalid quantity'
              WHEN price IS NULL OR NOT price > 0 THEN 'Invalid price' END AS error
  FROM o
), v AS (
  SELECT *, CASE WHEN action = 'BUY' THEN qty ELSE -qty END AS dq FROM s WHERE active AND error IS NULL
)
"""

NET_REVERSALS_SQL = ORDER_STATES + """
SELECT order_id, active, effective, last_event FROM s
"""

VALIDATE_ORDERS_SQL = ORDER_STATES + """
SELECT order_id, account_id, CASE WHEN error IS NULL THEN 'FILLED' ELSE 'INVALID' END AS status, error FROM s
"""

LARGE_TRADE_ALERTS_SQL = """
SELECT log_seq, order_id, symbol, abs(qty) * price AS notional,
       printf('ALERT large trade: %s %.4f %s notional %.2f', coalesce(action, '?'), abs(qty),
              coalesce(symbol, ''), abs(qty) * price) AS message
FROM (SELECT DISTINCT ON (log_seq) * FROM order_audit)
WHERE event = 'EXECUTE' AND qty IS NOT NULL AND price IS NOT NULL AND abs(qty) * price >= 5000
"""

ORDER_AUDIT_REPLAY_SQL = ORDER_STATES + """
, ps AS (SELECT account_id, symbol, sum(dq) AS position, -sum(dq * price) AS cash_flow FROM v GROUP BY ALL),
ac AS (
  SELECT ps.account_id, coalesce(any_value(accounts.initial_cash), 0) + sum(cash_flow) AS cash
  FROM ps LEFT JOIN accounts USING (account_id) GROUP BY ps.account_id
)
SELECT account_id, symbol, position, cash_flow, cash FROM ps JOIN ac USING (account_id)
"""

RUNNING_LEDGER_SQL = ORDER_STATES + """
SELECT order_id, v.account_id, symbol,
       sum(dq) OVER (PARTITION BY v.account_id, symbol ORDER BY ts, order_id ROWS UNBOUNDED PRECEDING) AS position,
       coalesce(accounts.initial_cash, 0)
         - sum(dq * price) OVER (PARTITION BY v.account_id ORDER BY ts, order_id ROWS UNBOUNDED PRECEDING) AS cash
FROM v LEFT JOIN accounts USING (account_id)
"""

# The average-cost recurrence, one order at a time per (account, symbol).
AVERAGE_COST_SQL = "WITH RECURSIVE" + ORDER_STATES.replace("WITH a AS", " a AS", 1) + """
, k AS (SELECT *, row_number() OVER (PARTITION BY account_id, symbol ORDER BY ts, order_id) AS n FROM v),
rec AS (
  SELECT account_id, symbol, n, order_id, dq AS q, CASE WHEN dq > 0 THEN price ELSE 0.0 END AS avg_price
  FROM k WHERE n = 1
  UNION ALL
  SELECT k.account_id, k.symbol, k.n, k.order_id, rec.q + k.dq,
         CASE WHEN k.dq > 0 THEN CASE WHEN rec.q + k.dq = 0 THEN 0.0
                                      ELSE (rec.q * rec.avg_price + k.dq * k.price) / (rec.q + k.dq) END
              ELSE rec.avg_price END
  FROM rec JOIN k ON k.account_id = rec.account_id AND k.symbol = rec.symbol AND k.n = rec.n + 1
)
SELECT order_id, account_id, symbol, q AS position, avg_price FROM rec
"""

ACCOUNT_LIMIT_BREACHES_SQL = ORDER_STATES + """
, l AS (
  SELECT v.*, coalesce(accounts.initial_cash, 1000000.0) AS ic,
         coalesce(sum(dq) OVER (PARTITION BY v.account_id, symbol ORDER BY ts, order_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_before,
         coalesce(sum(dq * price) OVER (PARTITION BY v.account_id ORDER BY ts, order_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spent_before
  FROM v LEFT JOIN accounts USING (account_id)
), b AS (
  SELECT *, CASE WHEN action = 'BUY' AND qty * price > ic - spent_before THEN 'insufficient cash'
                 WHEN action = 'SELL' AND qty > pos_before THEN 'insufficient shares' END AS breach
  FROM l
), f AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, order_id) AS rk FROM b WHERE breach IS NOT NULL
)
SELECT account_id, order_id, breach FROM f WHERE rk = 1
"""

ACCOUNT_SUMMARY_SQL = ORDER_STATES + """
, ps AS (SELECT account_id, symbol, sum(dq) AS pos FROM v GROUP BY ALL),
op AS (SELECT account_id, count(*) FILTER (WHERE pos <> 0) AS open_positions FROM ps GROUP BY ALL),
tr AS (
  SELECT account_id, count(*) AS trades, sum(dq * price) AS spent,
         count(*) FILTER (WHERE qty * price >= 5000) AS alerts
  FROM v GROUP BY ALL
), ll AS (SELECT account_id, sum(log_lines) AS log_lines FROM s GROUP BY ALL)
SELECT accounts.account_id, coalesce(initial_cash, 0) - coalesce(spent, 0) AS cash,
       coalesce(open_positions, 0) AS open_positions, coalesce(trades, 0) AS trades,
       coalesce(log_lines, 0) AS log_lines, coalesce(alerts, 0) AS alerts
FROM accounts LEFT JOIN tr USING (account_id) LEFT JOIN op USING (account_id) LEFT JOIN ll USING (account_id)
"""

_TICKS = """
, t AS (
  SELECT DISTINCT ON (seq) symbol, ts, seq, price FROM ticks
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
"""

VALUE_POSITIONS_SQL = ORDER_STATES + _TICKS + """
, lp AS (SELECT symbol, arg_max(price, (ts, seq)) AS last_price FROM t GROUP BY symbol),
ps AS (SELECT account_id, symbol, sum(dq) AS position FROM v GROUP BY ALL)
SELECT account_id, sum(coalesce(position * last_price, 0)) AS value
FROM ps LEFT JOIN lp USING (symbol) GROUP BY account_id
"""

MARK_AS_OF_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT order_id, arg_min(symbol, log_seq) AS symbol, arg_min(ts, log_seq) AS ts
    FROM (SELECT DISTINCT ON (log_seq) * FROM order_audit) GROUP BY order_id
  ) WHERE symbol IS NOT NULL AND symbol <> ''
)""" + _TICKS + """
, u AS (
  SELECT symbol, ts, seq, price, 0 AS kind, NULL::BIGINT AS order_id FROM t
  UNION ALL
  SELECT symbol, ts, NULL, NULL, 1, order_id FROM o
), m AS (
  SELECT *, last_value(price IGNORE NULLS) OVER w AS mark_price,
         last_value(CASE WHEN kind = 0 THEN ts END IGNORE NULLS) OVER w AS mark_ts
  FROM u WINDOW w AS (PARTITION BY symbol ORDER BY ts, kind, seq ROWS UNBOUNDED PRECEDING)
)
SELECT order_id, symbol, mark_price, mark_ts FROM m WHERE kind = 1
"""

_COSTS = AVERAGE_COST_SQL[:AVERAGE_COST_SQL.rindex("SELECT order_id")]

AVERAGE_COST_SHORT_COVER_SQL = _COSTS + """
, b AS (
  SELECT *, lag(q) OVER w AS position_before, lag(avg_price) OVER w AS avg_before, q > lag(q) OVER w AS bought
  FROM rec WINDOW w AS (PARTITION BY account_id, symbol ORDER BY n)
)
SELECT order_id, account_id, position_before, avg_before, q AS position, avg_price FROM b
WHERE bought AND position_before < -1e-9
"""

# Every account, day and symbol looks up its last order and the symbol's last tick.
ACCOUNT_EQUITY_HISTORY_SQL = _COSTS + _TICKS + """
, days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM t),
held AS (
  SELECT k.account_id, k.symbol, day, arg_max(rec.q, k.n) AS q, arg_max(rec.avg_price, k.n) AS avg_price, sum(k.dq * k.price) AS spent
  FROM days JOIN k ON CAST(k.ts AS DATE) <= day JOIN rec ON rec.order_id = k.order_id GROUP BY ALL
), marks AS (SELECT symbol, day, arg_max(price, (ts, seq)) AS mark FROM days JOIN t ON CAST(ts AS DATE) <= day GROUP BY ALL),
own AS (
  SELECT account_id, held.day, sum(q * coalesce(mark, avg_price)) AS value, sum(spent) AS spent
  FROM held LEFT JOIN marks ON marks.symbol = held.symbol AND marks.day = held.day GROUP BY ALL
), grid AS (SELECT account_id, coalesce(initial_cash, 0) AS ic, day FROM accounts CROSS JOIN days)
SELECT grid.account_id, grid.day, ic - coalesce(spent, 0) AS cash, coalesce(value, 0) AS value,
       ic - coalesce(spent, 0) + coalesce(value, 0) AS equity, coalesce(value, 0) - coalesce(spent, 0) AS pnl
FROM grid LEFT JOIN own ON own.account_id = grid.account_id AND own.day = grid.day
"""
