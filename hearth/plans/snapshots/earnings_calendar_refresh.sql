-- Earnings dates of flagged stocks from the 2024-06-15 calendar responses; a
-- single text entry counts as a one-element list.
WITH listings AS (SELECT ticker FROM ticker_list WHERE stocks_yn = 'Y'),
resp AS (SELECT DISTINCT * FROM ticker_payloads WHERE kind = 'calendar' AND fetched_on = DATE '2024-06-15'),
ok AS (SELECT ticker, payload FROM resp WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
ent AS (SELECT ticker, json_extract(payload, '$."Earnings Date"') AS e FROM ok),
vals AS (
  SELECT ent.ticker, x.value->>'$' AS value FROM ent, json_each(ent.e) x WHERE json_type(ent.e) = 'ARRAY'
  UNION ALL
  SELECT ticker, e->>'$' FROM ent WHERE json_type(e) NOT IN ('ARRAY', 'NULL')
)
SELECT 'Earnings Date' AS item, v.value, l.ticker FROM listings l JOIN vals v ON v.ticker = l.ticker
