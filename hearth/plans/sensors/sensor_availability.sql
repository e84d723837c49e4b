-- Seconds up and down per sensor and UTC day, and the outages that began on it.
WITH s AS (
  SELECT DISTINCT metadata_id, state_id, CAST(round(last_updated_ts * 1000000) AS BIGINT) AS us,
         coalesce(state IN ('', 'unknown', 'unavailable', 'backed_up'), TRUE) AS down
  FROM sensor_states
), o AS (
  SELECT *, lead(us) OVER w AS until, down AND NOT coalesce(lag(down) OVER w, FALSE) AS begins
  FROM s WINDOW w AS (PARTITION BY metadata_id ORDER BY us, state_id)
), d AS (
  SELECT *, unnest(range(us // 86400000000, coalesce(until, us) // 86400000000 + 1)) AS n FROM o
), p AS (
  SELECT metadata_id, n, down, begins AND us // 86400000000 = n AS begins,
         greatest(0, least(coalesce(until, us), (n + 1) * 86400000000) - greatest(us, n * 86400000000)) AS length
  FROM d
)
SELECT metadata_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day,
       coalesce(sum(length) FILTER (NOT down), 0) / 1000000 AS up_seconds,
       coalesce(sum(length) FILTER (down), 0) / 1000000 AS down_seconds,
       count(*) FILTER (begins) AS outages
FROM p GROUP BY metadata_id, n HAVING sum(length) > 0
