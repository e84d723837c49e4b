-- Hourly max, min and exact half-up mean of valid temperature readings of the
-- nine temperature sensors, for finished UTC days after the stored mark and
-- before 2024-03-31. The mean is computed on unscaled integers so that no
-- floating point enters it.
WITH readings AS (
  SELECT DISTINCT s.state_id, m.entity_id,
         CAST(make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day,
         hour(make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT))) AS hour,
         try_cast(s.state AS DECIMAL(28,18)) AS value
  FROM sensor_states s JOIN states_meta m ON m.metadata_id = s.metadata_id
  WHERE s.metadata_id IN (21, 23, 30, 36, 45, 70, 237, 257, 263)
    AND regexp_full_match(s.state, '[0-9]+(\.[0-9]+)?')
    AND try_cast(s.state AS DECIMAL(38,18)) BETWEEN 0 AND 150
), mark AS (
  SELECT max(temp_date) AS m FROM temperature_history
), agg AS (
  SELECT entity_id, day, hour, max(value) AS mx, min(value) AS mn, count(*) AS n,
         sum(CAST(replace(CAST(value AS VARCHAR), '.', '') AS HUGEINT)) AS sx
  FROM readings, mark
  WHERE day < DATE '2024-03-31' AND (mark.m IS NULL OR day > mark.m)
  GROUP BY entity_id, day, hour
)
SELECT day AS temp_date,
       CAST(hour AS INTEGER) AS temp_hour,
       mx AS temp_max,
       mn AS temp_min,
       CAST(CAST((2 * sx + n * CAST(10000000000000000 AS HUGEINT)) // (2 * n * CAST(10000000000000000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS temp_mean,
       entity_id,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS temp_created,
       strftime(day, '%Y/%-m/%-d') || '_' || CAST(hour AS VARCHAR) || '_' || entity_id AS temp_id
FROM agg
