-- One row per bar and price field whose value is neither NULL nor NaN.
SELECT * FROM (
  SELECT ticker, trade_date, 'open' AS field, open AS value FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'high', high FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'low', low FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'close', close FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'adj_close', adj_close FROM price_bars
  UNION ALL SELECT ticker, trade_date, 'volume', volume FROM price_bars
) WHERE value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
