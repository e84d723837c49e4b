-- Each listed name's newest stored day and the next day to fetch.
WITH newest AS (SELECT name, max(date) AS last_date FROM price_history GROUP BY name)
SELECT n.name, h.last_date, coalesce(h.last_date + 1, DATE '2022-01-03') AS start_date
FROM (SELECT DISTINCT name FROM ticker_list) n LEFT JOIN newest h ON h.name = n.name
