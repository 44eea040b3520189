"""Reference SQL (DuckDB dialect) for the portfolio jobs in
:mod:`tidemark.plans.portfolios`. Trees are walked with a recursive CTE."""

from tidemark.plans.ticks_sql import _RETURNS, W

_NODES = """
WITH RECURSIVE d AS (
  SELECT doc_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
  FROM (SELECT DISTINCT ON (doc_id) * FROM portfolio_docs)
), n(doc_id, path, node) AS (
  SELECT doc_id, CAST([] AS INTEGER[]), doc FROM d WHERE doc IS NOT NULL
  UNION ALL
  SELECT n.doc_id, list_append(n.path, CAST(i AS INTEGER)), json_extract(n.node, '$.sub_portfolios[' || i || ']')
  FROM n, range(CAST(coalesce(json_array_length(n.node, '$.sub_portfolios'), 0) AS BIGINT)) t(i)
  WHERE json_type(json_extract(n.node, '$.sub_portfolios[' || i || ']')) = 'OBJECT'
), h AS (
  SELECT doc_id, path, CAST(i AS INTEGER) AS ordinal, p->>'symbol' AS symbol,
         TRY_CAST(p->>'quantity' AS DOUBLE) AS quantity, TRY_CAST(p->>'price' AS DOUBLE) AS price
  FROM (SELECT doc_id, path, i, json_extract(node, '$.positions[' || i || ']') AS p
        FROM n, range(CAST(coalesce(json_array_length(node, '$.positions'), 0) AS BIGINT)) t(i))
)
"""

PORTFOLIO_TREE_LOAD_SQL = _NODES + """
SELECT doc_id, path, node->>'name' AS name, node->>'owner' AS owner, CAST(len(path) AS INTEGER) AS depth,
       CAST(coalesce(json_array_length(node, '$.positions'), 0) AS INTEGER) AS n_positions,
       CAST(coalesce(json_array_length(node, '$.sub_portfolios'), 0) AS INTEGER) AS n_children
FROM n
"""

PORTFOLIO_HOLDINGS_SQL = _NODES + """
SELECT doc_id, path, ordinal, symbol, quantity, price, quantity * price AS value FROM h
"""

POSITION_VALUE_SQL = _NODES + """
SELECT doc_id, path, ordinal, symbol, quantity * price AS value FROM h
"""

PORTFOLIO_VALUE_SQL = _NODES + """
SELECT n.doc_id, n.path, n.node->>'name' AS name,
       coalesce(sum(coalesce(h.quantity, 0) * coalesce(h.price, 0)) FILTER (WHERE h.path = n.path), 0) AS own_value,
       coalesce(sum(coalesce(h.quantity, 0) * coalesce(h.price, 0)), 0) AS total_value
FROM n LEFT JOIN h ON h.doc_id = n.doc_id AND list_slice(h.path, 1, len(n.path)) = n.path
GROUP BY n.doc_id, n.path, n.node->>'name'
"""

FLATTEN_POSITIONS_SQL = _NODES + """
SELECT n.doc_id, n.path, h.path AS holder_path, h.ordinal, h.symbol, h.quantity, h.price
FROM n JOIN h ON h.doc_id = n.doc_id AND list_slice(h.path, 1, len(n.path)) = n.path
"""

PORTFOLIO_TREE_LISTING_SQL = _NODES + """
SELECT doc_id, path, CAST(len(path) AS INTEGER) AS depth, node->>'name' AS name,
       row_number() OVER (PARTITION BY doc_id ORDER BY path) - 1 AS position
FROM n
"""

_RISK = _RETURNS + f"""
, k AS (SELECT *, max(price) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s),
vol AS (SELECT symbol, stddev_samp(ret) AS volatility FROM r GROUP BY symbol),
dd AS (SELECT symbol, min(price / peak - 1) AS drawdown FROM k GROUP BY symbol),
m AS (SELECT * FROM vol FULL JOIN dd USING (symbol))
"""

_NODES_AFTER_RISK = _NODES.replace("WITH RECURSIVE d AS", ", d AS")

ATTACH_POSITION_RISK_SQL = _RISK.replace("WITH ", "WITH RECURSIVE ", 1) + _NODES_AFTER_RISK + """
SELECT doc_id, path, ordinal, h.symbol, quantity * price AS value, m.volatility, m.drawdown
FROM h LEFT JOIN m ON m.symbol = h.symbol
"""

PORTFOLIO_RISK_REPORT_SQL = _RISK.replace("WITH ", "WITH RECURSIVE ", 1) + _NODES_AFTER_RISK + """
, hv AS (SELECT h.*, quantity * price AS value, m.volatility, m.drawdown FROM h LEFT JOIN m ON m.symbol = h.symbol)
SELECT n.doc_id, n.path, n.node->>'name' AS name,
       CASE WHEN count(hv.ordinal) = 0 THEN 0 ELSE coalesce(sum(hv.value), 0) END AS total_value,
       CASE WHEN count(hv.ordinal) = 0 THEN 0
            WHEN count(hv.ordinal) FILTER (WHERE hv.volatility IS NULL) > 0 THEN NULL
            ELSE sum(hv.volatility * hv.value) / nullif(coalesce(sum(hv.value), 0), 0) END AS aggregate_volatility,
       CASE WHEN count(hv.ordinal) = 0 THEN 0 ELSE min(hv.drawdown) END AS max_drawdown
FROM n LEFT JOIN hv ON hv.doc_id = n.doc_id AND hv.path = n.path
GROUP BY n.doc_id, n.path, n.node->>'name'
"""

INSTRUMENT_METRICS_SQL = _RETURNS + f"""
, k AS (SELECT *, max(price) {W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s),
vol AS (SELECT symbol, stddev_samp(ret) AS volatility FROM r GROUP BY symbol),
dd AS (SELECT symbol, min(price / peak - 1) AS max_drawdown FROM k GROUP BY symbol),
b AS (
  SELECT s.symbol AS bench FROM s JOIN instruments i ON i.symbol = s.symbol AND i.type = 'ETF'
  GROUP BY s.symbol ORDER BY count(*) DESC, s.symbol LIMIT 1
), br AS (SELECT rn - 1 AS ordinal, ret AS r_bench FROM rr WHERE symbol = (SELECT bench FROM b)),
pr AS (
  SELECT rr.symbol, rr.ret AS r, br.r_bench FROM rr JOIN br ON br.ordinal = rr.rn - 1
), bt AS (SELECT symbol, covar_samp(r, r_bench) / nullif(var_samp(r_bench), 0) AS beta FROM pr GROUP BY symbol)
SELECT i.symbol, i.type, i.price AS value, vol.volatility, bt.beta, dd.max_drawdown
FROM instruments i LEFT JOIN vol USING (symbol) LEFT JOIN bt USING (symbol) LEFT JOIN dd USING (symbol)
WHERE i.type IN ('Stock', 'Bond', 'ETF')
"""

CUSTOM_METRIC_SQL = INSTRUMENT_METRICS_SQL.replace(
    "vol AS (SELECT symbol, stddev_samp(ret) AS volatility FROM r GROUP BY symbol),",
    "vol AS (SELECT symbol, stddev_samp(ret) AS volatility, min(ret) AS worst_return,"
    " avg(CASE WHEN ret IS NOT NULL THEN CAST(ret > 0 AS DOUBLE) END) AS up_share FROM r GROUP BY symbol),",
).replace("SELECT i.symbol, i.type, i.price AS value, vol.volatility, bt.beta, dd.max_drawdown",
          "SELECT i.symbol, i.type, i.price AS value, vol.volatility, bt.beta, dd.max_drawdown, vol.worst_return,"
          " vol.up_share")

PORTFOLIO_MARK_TO_MARKET_SQL = _NODES + """
, lp AS (
  SELECT symbol, arg_max(price, (ts, seq)) AS mark FROM ticks
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY symbol
), v AS (
  SELECT h.doc_id, h.path, coalesce(quantity, 0) * coalesce(price, 0) AS book,
         coalesce(quantity, 0) * coalesce(mark, price, 0) AS market, mark IS NULL AS unpriced
  FROM h LEFT JOIN lp ON lp.symbol = h.symbol
)
SELECT n.doc_id, n.path, n.node->>'name' AS name, coalesce(sum(book), 0) AS book_value,
       coalesce(sum(market), 0) AS market_value, coalesce(sum(market), 0) - coalesce(sum(book), 0) AS pnl,
       count(*) FILTER (WHERE unpriced) AS unpriced
FROM n LEFT JOIN v ON v.doc_id = n.doc_id AND list_slice(v.path, 1, len(n.path)) = n.path
GROUP BY n.doc_id, n.path, n.node->>'name'
"""
