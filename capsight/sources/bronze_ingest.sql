-- Rows of each landed source table.
SELECT 'transaction_lines' AS table_name, count(*) AS row_count FROM transaction_lines
UNION ALL
SELECT 'outlet_master' AS table_name, count(*) AS row_count FROM outlet_master
UNION ALL
SELECT 'outlet_coordinates' AS table_name, count(*) AS row_count FROM outlet_coordinates
UNION ALL
SELECT 'distributor_seasonality' AS table_name, count(*) AS row_count FROM distributor_seasonality
UNION ALL
SELECT 'holiday_list' AS table_name, count(*) AS row_count FROM holiday_list
UNION ALL
SELECT 'poi_elements' AS table_name, count(*) AS row_count FROM poi_elements
