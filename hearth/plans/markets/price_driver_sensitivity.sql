-- Correlation and beta of every name's returns with those of each commodity, index and currency.
WITH p AS (
  SELECT name, date, avg(adj_close) AS p FROM price_history
  WHERE adj_close > 0 AND NOT isnan(adj_close) GROUP BY name, date
), d AS (
  SELECT DISTINCT name FROM ticker_list WHERE ticker_group IN ('Commodities', 'Index', 'FX')
), r AS (
  SELECT a.name, b.name AS driver, a.p / lag(a.p) OVER w - 1 AS x, b.p / lag(b.p) OVER w - 1 AS y
  FROM p a JOIN p b ON a.date = b.date AND a.name <> b.name WHERE b.name IN (SELECT name FROM d)
  WINDOW w AS (PARTITION BY a.name, b.name ORDER BY a.date)
)
SELECT name, driver, count(x) AS returns,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN covar_pop(x, y) / var_pop(y) END AS beta
FROM r GROUP BY name, driver HAVING count(x) >= 2
