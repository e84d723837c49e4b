-- The history with adjusted closes from the dividends and splits of the run of 2024-06-15.
WITH h AS (
  SELECT *, row_number() OVER () AS id, CASE WHEN isnan(close) THEN NULL ELSE close END AS quoted FROM price_history
), r AS (
  SELECT DISTINCT t.name, p.payload
  FROM ticker_payloads p JOIN ticker_list t USING (ticker)
  WHERE p.kind = 'actions' AND p.fetched_on = DATE '2024-06-15'
    AND CASE WHEN json_valid(p.payload) THEN json_type(p.payload) = 'ARRAY' END
), e AS (
  SELECT name, unnest(CAST(payload AS JSON[])) AS a FROM r
), a AS (
  SELECT DISTINCT name, TRY_CAST(a ->> '$.date' AS DATE) AS day, TRY_CAST(a ->> '$.dividends' AS DOUBLE) AS dividends,
         TRY_CAST(a ->> '$.stock_splits' AS DOUBLE) AS splits
  FROM e
), priced AS (
  SELECT a.name, a.day, coalesce(a.dividends, 0) AS dividends, coalesce(nullif(a.splits, 0), 1) AS splits,
         (SELECT max(struct_pack(d := h.date, c := h.quoted)) FROM h
          WHERE h.name = a.name AND h.date < a.day AND h.quoted IS NOT NULL).c AS c
  FROM a WHERE a.day <= (SELECT max(date) FROM h WHERE h.name = a.name)
), f AS (
  SELECT h.id, product((1 - dividends / c) / splits) AS factor
  FROM h JOIN priced p ON p.name = h.name AND p.day > h.date WHERE dividends < c GROUP BY h.id
)
SELECT h.name, h.date, h.open, h.high, h.low, h.close,
       CASE WHEN h.name IN (SELECT name FROM r) THEN h.quoted * coalesce(f.factor, 1) ELSE h.adj_close END AS adj_close,
       h.volume
FROM h LEFT JOIN f USING (id)
