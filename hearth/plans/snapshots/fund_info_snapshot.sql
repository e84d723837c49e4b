-- Allow-listed attributes of mutual funds from the 2024-06-15 run.
WITH listings AS (SELECT ticker FROM ticker_list WHERE ticker_group = 'Mutual Funds'),
resp AS (SELECT DISTINCT * FROM ticker_payloads WHERE kind = 'info' AND fetched_on = DATE '2024-06-15'),
ok AS (SELECT ticker, payload FROM resp WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
attrs AS (
  SELECT ok.ticker, k.key AS info_item, CASE json_type(k.value) WHEN 'VARCHAR' THEN k.value->>'$' WHEN 'NULL' THEN NULL ELSE CAST(k.value AS VARCHAR) END AS value
  FROM ok, json_each(ok.payload) k
),
items AS (SELECT * FROM (VALUES ('category'), ('fundFamily'), ('totalAssets'), ('ytdReturn'), ('annualReportExpenseRatio'), ('threeYearAverageReturn'), ('morningStarRating')) t(info_item))
SELECT a.info_item, a.value, l.ticker, DATE '2024-06-15' AS date
FROM listings l JOIN attrs a ON a.ticker = l.ticker JOIN items i ON i.info_item = a.info_item
