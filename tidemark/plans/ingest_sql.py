"""Reference SQL (DuckDB dialect) for the ingest jobs in :mod:`tidemark.plans.ingest`.

XML well-formedness is stated as "the body ends with its root's closing tag", which
is how a cut-off message shows in these feeds.
"""

_MSGS = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM vendor_quotes),
mj AS (
  SELECT msg_id, format,
         CASE WHEN format IN ('json_flat', 'json_keyed') AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN CAST(body AS JSON) END AS jb
  FROM m
)
"""

_JSON_FLAT = """
SELECT msg_id, 'json_flat' AS format, jb->>'ticker' AS symbol,
       TRY_CAST(jb->>'timestamp' AS TIMESTAMPTZ) AS ts,
       TRY_CAST(jb->>'last_price' AS DOUBLE) AS price, CAST(NULL AS DOUBLE) AS volume
FROM mj WHERE format = 'json_flat' AND jb IS NOT NULL
"""

_JSON_KEYED = """
SELECT msg_id, 'json_keyed' AS format, k AS symbol, TRY_CAST(e->>'ts' AS TIMESTAMPTZ) AS ts,
       TRY_CAST(e->>'price' AS DOUBLE) AS price, TRY_CAST(e->>'volume' AS DOUBLE) AS volume
FROM (
  SELECT msg_id, k, json_extract(jb, '$."' || k || '"') AS e
  FROM (SELECT msg_id, jb, unnest(json_keys(jb)) AS k FROM mj WHERE format = 'json_keyed' AND jb IS NOT NULL)
) WHERE json_type(e) = 'OBJECT' AND len(json_keys(e)) > 0
"""

_XML_FLAT = """
SELECT msg_id, 'xml_flat' AS format, trim(regexp_extract(body, '<symbol>(.*?)</symbol>', 1)) AS symbol,
       TRY_CAST(nullif(trim(regexp_extract(body, '<timestamp>(.*?)</timestamp>', 1)), '') AS TIMESTAMPTZ) AS ts,
       TRY_CAST(regexp_extract(body, '<price>(.*?)</price>', 1) AS DOUBLE) AS price, CAST(NULL AS DOUBLE) AS volume
FROM m WHERE format = 'xml_flat' AND rtrim(body) LIKE '%</instrument>'
"""

_XML_FIELDS = """
SELECT msg_id, 'xml_fields' AS format, symbol,
       TRY_CAST(nullif(regexp_extract(s, '<field name="TIME">([^<]*)</field>', 1), '') || 'Z' AS TIMESTAMPTZ) AS ts,
       TRY_CAST(regexp_extract(s, '<field name="PX_LAST">([^<]*)</field>', 1) AS DOUBLE) AS price,
       TRY_CAST(nullif(regexp_extract(s, '<field name="VOLUME">([^<]*)</field>', 1), '') AS DOUBLE) AS volume
FROM (
  SELECT msg_id, s, regexp_extract(s, 'symbol="([^"]*)"', 1) AS symbol,
         row_number() OVER (PARTITION BY msg_id, regexp_extract(s, 'symbol="([^"]*)"', 1) ORDER BY i) AS k
  FROM (SELECT msg_id, secs[i + 1] AS s, i
        FROM (SELECT msg_id, regexp_extract_all(body, '(?s)<security\\b[^>]*?(?:/>|>.*?</security>)') AS secs
              FROM m WHERE format = 'xml_fields' AND rtrim(body) LIKE '%</feed>'),
             unnest(range(len(secs))) AS t(i))
) WHERE k = 1
"""

PARSE_QUOTES_JSON_FLAT_SQL = _MSGS + "SELECT msg_id, symbol, ts, price, volume FROM (" + _JSON_FLAT + ")"
PARSE_QUOTES_JSON_KEYED_SQL = _MSGS + "SELECT msg_id, symbol, ts, price, volume FROM (" + _JSON_KEYED + ")"
PARSE_QUOTES_XML_FLAT_SQL = _MSGS + "SELECT msg_id, symbol, ts, price, volume FROM (" + _XML_FLAT + ")"
PARSE_QUOTES_XML_FIELDS_SQL = _MSGS + "SELECT msg_id, symbol, ts, price, volume FROM (" + _XML_FIELDS + ")"

VENDOR_QUOTE_INGEST_SQL = _MSGS + " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in (_JSON_FLAT, _JSON_KEYED, _XML_FLAT, _XML_FIELDS))

CLASSIFY_INSTRUMENTS_SQL = """
SELECT symbol, type, coalesce(type IN ('Stock', 'Bond', 'ETF'), false) AS valid,
       CASE WHEN NOT coalesce(type IN ('Stock', 'Bond', 'ETF'), false) THEN 'Unknown instrument type' END AS error,
       CASE WHEN type = 'Bond' THEN maturity END AS maturity
FROM instruments
"""

INSTRUMENT_MASTER_LOAD_SQL = """
SELECT symbol, type, price, sector, issuer, CASE WHEN type = 'Bond' THEN maturity END AS maturity
FROM instruments WHERE type IN ('Stock', 'Bond', 'ETF')
"""

STRATEGY_PARAMS_CHECK_SQL = """
WITH a AS (
  SELECT account_id, strategy, json_valid(params) AND json_type(params) = 'OBJECT' AS obj,
         params->'window' AS jw, params->'k' AS jk, params->'qty' AS jq, params->'fee' AS jf
  FROM accounts
), b AS (
  SELECT *, TRY_CAST(jw->>'$' AS DOUBLE) AS w, TRY_CAST(jk->>'$' AS DOUBLE) AS k,
         TRY_CAST(jq->>'$' AS DOUBLE) AS q, TRY_CAST(jf->>'$' AS DOUBLE) AS f
  FROM a
)
SELECT account_id, strategy, CASE WHEN w = floor(w) THEN CAST(w AS INTEGER) END AS window, k, q AS qty, f AS fee,
       coalesce(obj, false)
       AND NOT (jw IS NOT NULL AND json_type(jw) <> 'NULL' AND (w IS NULL OR w < 2 OR w <> floor(w)))
       AND NOT (jk IS NOT NULL AND json_type(jk) <> 'NULL' AND (k IS NULL OR k <= 0))
       AND NOT (jq IS NOT NULL AND json_type(jq) <> 'NULL' AND (q IS NULL OR q <= 0))
       AND NOT (jf IS NOT NULL AND json_type(jf) <> 'NULL' AND (f IS NULL OR f < 0)) AS valid
FROM b
"""
