-- Stored instrument days with more than one row, and their distinct versions.
SELECT name, date, count(*) AS rows,
       count(DISTINCT (name, date, open, high, low, close, adj_close, volume)) AS variants
FROM price_history
GROUP BY name, date
HAVING count(*) > 1
