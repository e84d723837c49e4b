-- Resolved feed bars under every name listed for their ticker, except rows
-- already stored identically (NULLs equal); each row once.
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
), named AS (
  SELECT DISTINCT t.name, r.trade_date AS date, r.open, r.high, r.low, r.close, r.adj_close, r.volume
  FROM r JOIN (SELECT DISTINCT name, ticker FROM ticker_list) t ON t.ticker = r.ticker
  WHERE r.rk = 1
)
SELECT * FROM named n
WHERE NOT EXISTS (
  SELECT 1 FROM price_history h
  WHERE h.name IS NOT DISTINCT FROM n.name AND h.date IS NOT DISTINCT FROM n.date
    AND h.open IS NOT DISTINCT FROM n.open AND h.high IS NOT DISTINCT FROM n.high
    AND h.low IS NOT DISTINCT FROM n.low AND h.close IS NOT DISTINCT FROM n.close
    AND h.adj_close IS NOT DISTINCT FROM n.adj_close AND h.volume IS NOT DISTINCT FROM n.volume)
