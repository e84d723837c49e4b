-- What each UTC day of the log holds.
SELECT CAST(make_timestamp(CAST(floor(last_updated_ts * 1000000) AS BIGINT)) AS DATE) AS day,
       count(DISTINCT state_id) AS states, count(DISTINCT metadata_id) AS sensors,
       count(*) - count(DISTINCT state_id) AS replays
FROM sensor_states GROUP BY day
