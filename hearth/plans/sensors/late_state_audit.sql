-- Distinct states per sensor and UTC day on or before its backup's mark
-- (runtime sensors: newest ac_date; temperature sensors: newest temp_date).
WITH marks AS (
  SELECT CAST(id AS BIGINT) AS metadata_id, (SELECT max(ac_date) FROM runtime_history) AS mark
  FROM (VALUES (1), (2), (3), (4), (5)) t(id)
  UNION ALL
  SELECT CAST(id AS BIGINT), (SELECT max(temp_date) FROM temperature_history)
  FROM (VALUES (21), (23), (30), (36), (45), (70), (237), (257), (263)) t(id)
), keyed AS (
  SELECT state_id, metadata_id,
         CAST(make_timestamp(CAST(floor(last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day
  FROM sensor_states
)
SELECT k.metadata_id, k.day, m.mark, count(DISTINCT k.state_id) AS rows
FROM keyed k JOIN marks m ON m.metadata_id = k.metadata_id
WHERE k.day <= m.mark
GROUP BY k.metadata_id, k.day, m.mark
