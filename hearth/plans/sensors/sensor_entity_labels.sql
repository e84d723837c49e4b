-- Domain, object, location code (characters 8-9, upper-cased) and action
-- label (second '_' field, each alphanumeric run capitalised) of every sensor.
SELECT metadata_id, entity_id,
       split_part(entity_id, '.', 1) AS domain,
       CASE WHEN strpos(entity_id, '.') > 0 THEN substr(entity_id, strpos(entity_id, '.') + 1) ELSE '' END AS object,
       upper(substr(entity_id, 8, 2)) AS location,
       array_to_string(list_transform(regexp_extract_all(split_part(entity_id, '_', 2), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS action
FROM states_meta
