-- One verdict per distinct state: missing (NULL or a sentinel text), not a
-- plain unsigned decimal, outside 0..150, or valid with its exact value.
WITH s AS (
  SELECT DISTINCT state_id, metadata_id, state FROM sensor_states
), c AS (
  SELECT *,
         CASE WHEN state IS NULL OR state IN ('', 'unknown', 'unavailable', 'backed_up') THEN 'missing'
              WHEN NOT regexp_full_match(state, '[0-9]+(\.[0-9]+)?') THEN 'not_numeric'
              WHEN coalesce(try_cast(state AS DECIMAL(38,18)) BETWEEN 0 AND 150, false) = false THEN 'out_of_range'
         END AS reason
  FROM s
)
SELECT state_id, metadata_id, state, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(state AS DECIMAL(28,18)) END AS value
FROM c
