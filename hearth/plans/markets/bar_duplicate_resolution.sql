-- Per ticker and day, every bar tied for the largest high + volume (NaN as
-- NULL; unscored bars dropped), identical rows collapsed.
WITH b AS (
  SELECT ticker, trade_date,
         CASE WHEN CAST(open AS VARCHAR) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN CAST(adj_close AS VARCHAR) = 'nan' THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN CAST(volume AS VARCHAR) = 'nan' THEN NULL ELSE volume END AS volume
  FROM price_bars
), r AS (
  SELECT *, rank() OVER (PARTITION BY ticker, trade_date ORDER BY high + volume DESC) AS rk
  FROM b WHERE high + volume IS NOT NULL
)
SELECT DISTINCT ticker, trade_date, open, high, low, close, adj_close, volume FROM r WHERE rk = 1
