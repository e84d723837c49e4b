-- New bars of each listed (name, ticker) from the day after the name's newest
-- stored day (or 2022-01-03) up to 2024-06-27; best-scored ties kept per
-- name and day, identical rows collapsed.
WITH newest AS (SELECT name, max(date) AS last_date FROM price_history GROUP BY name),
starts AS (
  SELECT t.name, t.ticker, coalesce(h.last_date + 1, DATE '2022-01-03') AS start
  FROM (SELECT DISTINCT name, ticker FROM ticker_list) t LEFT JOIN newest h ON h.name = t.name
), b AS (
  SELECT ticker, trade_date,
         CASE WHEN CAST(open AS VARCHAR) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN CAST(adj_close AS VARCHAR) = 'nan' THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN CAST(volume AS VARCHAR) = 'nan' THEN NULL ELSE volume END AS volume
  FROM price_bars
), c AS (
  SELECT s.name, b.* FROM b JOIN starts s ON s.ticker = b.ticker
  WHERE b.trade_date >= s.start AND b.trade_date < DATE '2024-06-28' AND b.high + b.volume IS NOT NULL
), r AS (
  SELECT *, rank() OVER (PARTITION BY name, trade_date ORDER BY high + volume DESC) AS rk FROM c
)
SELECT DISTINCT trade_date AS date, open, high, low, close, adj_close, volume, name FROM r WHERE rk = 1
