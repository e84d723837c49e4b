-- Stored prices with the figures of the newest response on or before their day.
WITH info AS (
  SELECT ticker, fetched_on, payload,
         row_number() OVER (PARTITION BY ticker, fetched_on ORDER BY fetched_at DESC, payload DESC) AS n
  FROM ticker_payloads
  WHERE kind = 'info' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), p AS (
  SELECT h.name, i.ticker, h.date, CASE WHEN isnan(h.close) THEN NULL ELSE h.close END AS close
  FROM price_history h JOIN (SELECT DISTINCT name, ticker FROM ticker_list) i USING (name)
), j AS (
  SELECT p.*, f.fetched_on AS info_on, f.payload
  FROM p ASOF LEFT JOIN (SELECT * FROM info WHERE n = 1) f ON f.ticker = p.ticker AND f.fetched_on <= p.date
)
SELECT name, ticker, date, close, info_on,
       CASE WHEN json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.marketCap' AS DOUBLE) END AS market_cap,
       CASE WHEN json_type(payload, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.trailingPE' AS DOUBLE) END AS trailing_pe,
       CASE WHEN json_type(payload, '$.beta') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.beta' AS DOUBLE) END AS beta,
       CASE WHEN json_type(payload, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.dividendYield' AS DOUBLE) END AS dividend_yield
FROM j
