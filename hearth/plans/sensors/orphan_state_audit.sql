-- Sensor ids with states but no name: distinct states and first/last epoch.
SELECT s.metadata_id, count(DISTINCT s.state_id) AS rows,
       min(s.last_updated_ts) AS first_ts, max(s.last_updated_ts) AS last_ts
FROM sensor_states s
WHERE NOT EXISTS (SELECT 1 FROM states_meta m WHERE m.metadata_id = s.metadata_id)
GROUP BY s.metadata_id
