-- Hours on which the stored temperature backup and the log disagree.
WITH days AS (
  SELECT (SELECT CAST(make_timestamp(CAST(floor(min(last_updated_ts) * 1000000) AS BIGINT)) AS DATE) FROM sensor_states) AS first,
         (SELECT max(temp_date) FROM temperature_history) AS last
), r AS (
  SELECT DISTINCT m.entity_id, s.state_id, make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT)) AS t,
         CAST(s.state AS DECIMAL(28, 18)) AS v
  FROM sensor_states s JOIN states_meta m USING (metadata_id)
  WHERE s.metadata_id IN (21, 23, 30, 36, 45, 70, 237, 257, 263)
    AND CASE WHEN regexp_full_match(s.state, '[0-9]+(\.[0-9]+)?') THEN CAST(s.state AS DECIMAL(38, 18)) <= 150 END
), l AS (
  SELECT entity_id, CAST(t AS DATE) AS temp_date, CAST(hour(t) AS INTEGER) AS temp_hour, max(v) AS mx, min(v) AS mn,
         CAST(round(CAST(sum(v) AS DOUBLE) / count(*) + 1e-9, 2) AS DECIMAL(12, 2)) AS mean
  FROM r, days WHERE CAST(t AS DATE) BETWEEN first AND last GROUP BY ALL
), h AS (
  SELECT entity_id, temp_date, temp_hour, count(*) AS n, max(temp_max) AS mx, max(temp_min) AS mn, max(temp_mean) AS mean
  FROM temperature_history, days WHERE temp_date BETWEEN first AND last GROUP BY ALL
), b AS (
  SELECT entity_id, temp_date, temp_hour,
         CASE WHEN h.n > 1 THEN 'repeated' WHEN h.n IS NULL THEN 'missing' WHEN l.mx IS NULL THEN 'unsupported'
              WHEN (h.mx, h.mn, h.mean) <> (l.mx, l.mn, l.mean) THEN 'different' END AS problem,
         CASE WHEN h.n = 1 THEN h.mean END AS stored_mean, l.mean AS log_mean
  FROM h FULL JOIN l USING (entity_id, temp_date, temp_hour)
)
SELECT * FROM b WHERE problem IS NOT NULL
