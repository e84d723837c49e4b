-- Warehouse table and view names containing 'wo'.
SELECT DISTINCT object_name AS table_name
FROM db_dictionary
WHERE engine = 'WAREHOUSE_MS' AND lower(object_name) LIKE lower('%wo%')
