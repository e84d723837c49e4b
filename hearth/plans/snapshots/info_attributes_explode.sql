-- Every top-level attribute of every parsed 'info' response.
WITH ok AS (
  SELECT DISTINCT * FROM ticker_payloads
  WHERE kind = 'info' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT ok.ticker, ok.fetched_on, k.key AS info_item, CASE json_type(k.value) WHEN 'VARCHAR' THEN k.value->>'$' WHEN 'NULL' THEN NULL ELSE CAST(k.value AS VARCHAR) END AS value
FROM ok, json_each(ok.payload) k
