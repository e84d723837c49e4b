-- State ids present more than once, with the number of distinct full rows.
SELECT state_id, count(*) AS copies,
       count(DISTINCT (state_id, metadata_id, state, last_updated_ts, last_changed_ts, attributes)) AS variants,
       count(DISTINCT (state_id, metadata_id, state, last_updated_ts, last_changed_ts, attributes)) = 1 AS identical
FROM sensor_states
GROUP BY state_id
HAVING count(*) > 1
