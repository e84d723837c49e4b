-- Peak runtime hours per runtime sensor (ids 1-5) and finished UTC day after
-- the stored mark and before 2024-03-31; states are trimmed and must be
-- signed decimals; unnamed sensors share one NULL entity; only positive peaks.
WITH vals AS (
  SELECT s.metadata_id,
         CAST(make_timestamp(CAST(floor(s.last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day,
         regexp_replace(s.state, '^\s+|\s+$', '', 'g') AS txt
  FROM sensor_states s
  WHERE s.metadata_id IN (1, 2, 3, 4, 5)
), mark AS (
  SELECT max(ac_date) AS m FROM runtime_history
), peaks AS (
  SELECT m.entity_id, v.day, max(try_cast(v.txt AS DECIMAL(28,18))) AS hours
  FROM vals v LEFT JOIN states_meta m ON m.metadata_id = v.metadata_id CROSS JOIN mark
  WHERE regexp_full_match(v.txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND v.day < DATE '2024-03-31' AND (mark.m IS NULL OR v.day > mark.m)
  GROUP BY m.entity_id, v.day
  HAVING max(try_cast(v.txt AS DECIMAL(28,18))) > 0
), labeled AS (
  SELECT *, upper(substr(entity_id, 8, 2)) AS loc,
         array_to_string(list_transform(
           regexp_extract_all(split_part(entity_id, '_', 2), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS act
  FROM peaks
)
SELECT day AS ac_date, loc AS ac_location, act AS ac_action, hours AS ac_hours,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS ac_created,
       strftime(day, '%Y/%-m/%-d') || '_' || loc || '_' || act AS ac_id
FROM labeled
