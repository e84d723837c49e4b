-- Row and column counts of the landed tables.
SELECT 'sensor_states' AS table_name, count(*) AS rows, 6 AS columns, count(*) = 0 AS empty FROM sensor_states
UNION ALL SELECT 'states_meta', count(*), 2, count(*) = 0 FROM states_meta
UNION ALL SELECT 'runtime_history', count(*), 6, count(*) = 0 FROM runtime_history
UNION ALL SELECT 'temperature_history', count(*), 8, count(*) = 0 FROM temperature_history
UNION ALL SELECT 'price_bars', count(*), 9, count(*) = 0 FROM price_bars
UNION ALL SELECT 'price_history', count(*), 8, count(*) = 0 FROM price_history
UNION ALL SELECT 'ticker_list', count(*), 5, count(*) = 0 FROM ticker_list
UNION ALL SELECT 'ticker_payloads', count(*), 5, count(*) = 0 FROM ticker_payloads
UNION ALL SELECT 'place_geocodes', count(*), 5, count(*) = 0 FROM place_geocodes
UNION ALL SELECT 'venue_responses', count(*), 5, count(*) = 0 FROM venue_responses
UNION ALL SELECT 'venue_categories', count(*), 2, count(*) = 0 FROM venue_categories
UNION ALL SELECT 'db_dictionary', count(*), 11, count(*) = 0 FROM db_dictionary
