-- Valid tables of the two operational engines whose name contains 'order'
-- (any case), with their number of column rows.
SELECT engine, owner, object_name AS table_name, 'VALID' AS status, count(*) AS columns
FROM db_dictionary
WHERE engine IN ('ENGINE1', 'ENGINE2') AND object_type = 'TABLE' AND status = 'VALID'
  AND lower(object_name) LIKE lower('%order%')
GROUP BY engine, owner, object_name
