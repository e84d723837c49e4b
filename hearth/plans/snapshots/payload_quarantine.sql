-- Responses that are missing, not valid JSON, or of the wrong shape for their kind.
SELECT * FROM (
  SELECT ticker, kind, fetched_on, fetched_at,
         CASE WHEN payload IS NULL THEN 'null'
              WHEN NOT json_valid(payload) THEN 'unparsable'
              WHEN kind IN ('info', 'calendar') AND json_type(payload) <> 'OBJECT' THEN 'wrong_shape'
              WHEN kind = 'actions' AND json_type(payload) <> 'ARRAY' THEN 'wrong_shape'
         END AS problem
  FROM ticker_payloads
) WHERE problem IS NOT NULL
