-- Hourly max, min, exact half-up mean and count of valid readings for every
-- named sensor over all UTC days; replayed states count once.
WITH readings AS (
  SELECT DISTINCT s.state_id, m.entity_id,
         CAST(make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day,
         hour(make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT))) AS hour,
         try_cast(s.state AS DECIMAL(28,18)) AS value
  FROM sensor_states s JOIN states_meta m ON m.metadata_id = s.metadata_id
  WHERE regexp_full_match(s.state, '[0-9]+(\.[0-9]+)?')
    AND try_cast(s.state AS DECIMAL(38,18)) BETWEEN 0 AND 150
), agg AS (
  SELECT entity_id, day, hour, max(value) AS mx, min(value) AS mn, count(*) AS n,
         sum(CAST(replace(CAST(value AS VARCHAR), '.', '') AS HUGEINT)) AS sx
  FROM readings
  GROUP BY entity_id, day, hour
)
SELECT entity_id, day, CAST(hour AS INTEGER) AS hour, mx AS max_value, mn AS min_value,
       CAST(CAST((2 * sx + n * CAST(10000000000000000 AS HUGEINT)) // (2 * n * CAST(10000000000000000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS mean_value,
       n AS readings
FROM agg
