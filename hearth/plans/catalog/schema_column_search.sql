-- Warehouse columns whose name contains 'number'.
SELECT object_name AS table_name, column_name, ordinal_position, is_nullable, data_type
FROM db_dictionary
WHERE engine = 'WAREHOUSE_MS' AND lower(column_name) LIKE lower('%number%')
