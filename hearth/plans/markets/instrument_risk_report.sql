-- Return, volatility and deepest fall per name over its priced days.
WITH d AS (
  SELECT name, date, avg(adj_close) AS p FROM price_history
  WHERE adj_close > 0 AND NOT isnan(adj_close) GROUP BY name, date
), s AS (
  SELECT name, date, p, p / lag(p) OVER w - 1 AS r, 1 - p / max(p) OVER w AS fall
  FROM d WINDOW w AS (PARTITION BY name ORDER BY date)
)
SELECT name, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       arg_max(p, date) / arg_min(p, date) - 1 AS total_return,
       stddev_samp(r) AS volatility, max(fall) AS max_drawdown
FROM s GROUP BY name
