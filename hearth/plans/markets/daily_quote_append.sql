-- The 2024-06-27 quote of every listed ticker: each field's largest
-- non-missing value that day; tickers with no value give no row.
WITH q AS (
  SELECT ticker,
         max(CASE WHEN CAST(adj_close AS VARCHAR) = 'nan' THEN NULL ELSE adj_close END) AS adj_close,
         max(CASE WHEN CAST(close AS VARCHAR) = 'nan' THEN NULL ELSE close END) AS close,
         max(CASE WHEN CAST(high AS VARCHAR) = 'nan' THEN NULL ELSE high END) AS high,
         max(CASE WHEN CAST(low AS VARCHAR) = 'nan' THEN NULL ELSE low END) AS low,
         max(CASE WHEN CAST(open AS VARCHAR) = 'nan' THEN NULL ELSE open END) AS open,
         max(CASE WHEN CAST(volume AS VARCHAR) = 'nan' THEN NULL ELSE volume END) AS volume
  FROM price_bars
  WHERE trade_date = DATE '2024-06-27' AND ticker IN (SELECT ticker FROM ticker_list)
  GROUP BY ticker
)
SELECT DATE '2024-06-27' AS date, ticker, adj_close, close, high, low, open, volume
FROM q WHERE coalesce(adj_close, close, high, low, open, volume) IS NOT NULL
