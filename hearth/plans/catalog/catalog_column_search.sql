-- Columns of the two operational engines whose name contains 'number'.
SELECT owner, object_name AS table_name, column_name, data_type, data_length, engine
FROM db_dictionary
WHERE engine IN ('ENGINE1', 'ENGINE2') AND lower(column_name) LIKE lower('%number%')
