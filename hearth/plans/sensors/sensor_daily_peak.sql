-- Positive daily peak of numeric (trimmed, signed decimal) states for every
-- sensor and UTC day over the whole log, with distinct numeric states counted.
WITH vals AS (
  SELECT state_id, metadata_id,
         CAST(make_timestamp(CAST(floor(last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day,
         regexp_replace(state, '^\s+|\s+$', '', 'g') AS txt
  FROM sensor_states
)
SELECT metadata_id, day, max(try_cast(txt AS DECIMAL(28,18))) AS peak,
       count(DISTINCT state_id) AS readings
FROM vals
WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY metadata_id, day
HAVING max(try_cast(txt AS DECIMAL(28,18))) > 0
