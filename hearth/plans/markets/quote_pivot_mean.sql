-- One row per ticker and day with at least one value; each field the mean of
-- its non-missing values.
WITH long AS (
  SELECT * FROM (
  SELECT ticker, trade_date, 'open' AS field, open AS value FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'high', high FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'low', low FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'close', close FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'adj_close', adj_close FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'volume', volume FROM price_bars
  ) WHERE value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
)
SELECT ticker, trade_date,
       avg(value) FILTER (WHERE field = 'adj_close') AS adj_close,
       avg(value) FILTER (WHERE field = 'close') AS close,
       avg(value) FILTER (WHERE field = 'high') AS high,
       avg(value) FILTER (WHERE field = 'low') AS low,
       avg(value) FILTER (WHERE field = 'open') AS open,
       avg(value) FILTER (WHERE field = 'volume') AS volume
FROM long
GROUP BY ticker, trade_date
