-- Dividends and splits of flagged stocks from the 2024-06-15 action responses.
WITH listings AS (SELECT ticker FROM ticker_list WHERE stocks_yn = 'Y'),
resp AS (SELECT DISTINCT * FROM ticker_payloads WHERE kind = 'actions' AND fetched_on = DATE '2024-06-15'),
ok AS (SELECT ticker, payload FROM resp WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
el AS (SELECT ok.ticker, e.value AS a FROM ok, json_each(ok.payload) e)
SELECT try_cast(el.a->>'date' AS DATE) AS date,
       try_cast(el.a->>'dividends' AS DOUBLE) AS dividends,
       try_cast(el.a->>'stock_splits' AS DOUBLE) AS stock_splits,
       l.ticker
FROM listings l JOIN el ON el.ticker = l.ticker
