-- Every distinct action, earnings date and attribute of a ticker with the first day it was reported.
WITH ok AS (SELECT * FROM ticker_payloads WHERE json_valid(payload)),
actions AS (
  SELECT ok.ticker, e.value->>'date' AS d, 'action' AS event,
         CASE WHEN json_type(e.value->'dividends') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e.value->>'dividends' AS DOUBLE) END AS dividends,
         CASE WHEN json_type(e.value->'stock_splits') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e.value->>'stock_splits' AS DOUBLE) END AS stock_splits,
         NULL AS info_item, NULL AS value, ok.fetched_on
  FROM ok, json_each(ok.payload) e
  WHERE ok.kind = 'actions' AND json_type(ok.payload) = 'ARRAY' AND json_type(e.value) = 'OBJECT'
),
entries AS (
  SELECT ticker, fetched_on, json_extract(payload, '$."Earnings Date"') AS e FROM ok
  WHERE kind = 'calendar' AND json_type(payload) = 'OBJECT'
),
earnings AS (
  SELECT t.ticker, x.value->>'$' AS d, t.fetched_on FROM entries t, json_each(t.e) x WHERE json_type(t.e) = 'ARRAY'
  UNION ALL
  SELECT ticker, e->>'$', fetched_on FROM entries WHERE json_type(e) = 'VARCHAR'
),
attributes AS (
  SELECT ok.ticker, ok.fetched_on, k.key AS info_item,
         CASE json_type(k.value) WHEN 'VARCHAR' THEN k.value->>'$' WHEN 'NULL' THEN NULL ELSE CAST(k.value AS VARCHAR) END AS value
  FROM ok, json_each(ok.payload) k
  WHERE ok.kind = 'info' AND json_type(ok.payload) = 'OBJECT'
),
dated AS (
  SELECT ticker, d, event, dividends, stock_splits, info_item, value, fetched_on FROM actions
  UNION ALL SELECT ticker, d, 'earnings', NULL, NULL, NULL, NULL, fetched_on FROM earnings
  UNION ALL SELECT ticker, CAST(fetched_on AS VARCHAR), 'attribute', NULL, NULL, info_item, value, fetched_on FROM attributes
)
SELECT ticker, try_cast(d AS DATE) AS day, event, dividends, stock_splits, info_item, value, min(fetched_on) AS first_seen
FROM dated
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL
GROUP BY ALL
