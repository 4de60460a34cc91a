-- Columns, declared types, row and null counts of the six source tables.
SELECT 'transaction_lines' AS table_name, 'outlet_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_id IS NULL) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'year' AS column_name, CAST(2 AS INTEGER) AS position, 'int' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE year IS NULL) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'month' AS column_name, CAST(3 AS INTEGER) AS position, 'int' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE month IS NULL) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'distributor_id' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE distributor_id IS NULL) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'volume_liters' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE volume_liters IS NULL OR isnan(volume_liters)) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'total_bill_value' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE total_bill_value IS NULL OR isnan(total_bill_value)) AS null_count FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'recorded_at' AS column_name, CAST(7 AS INTEGER) AS position, 'timestamp' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE recorded_at IS NULL) AS null_count FROM transaction_lines
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_id IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_name' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_name IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_type' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_type IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_size' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_size IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_master' AS table_name, 'cooler_count' AS column_name, CAST(5 AS INTEGER) AS position, 'int' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE cooler_count IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_master' AS table_name, 'registered_on' AS column_name, CAST(6 AS INTEGER) AS position, 'date' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE registered_on IS NULL) AS null_count FROM outlet_master
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'outlet_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE outlet_id IS NULL) AS null_count FROM outlet_coordinates
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'latitude' AS column_name, CAST(2 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS null_count FROM outlet_coordinates
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'longitude' AS column_name, CAST(3 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS null_count FROM outlet_coordinates
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'distributor_id' AS column_name, CAST(1 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE distributor_id IS NULL) AS null_count FROM distributor_seasonality
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'year' AS column_name, CAST(2 AS INTEGER) AS position, 'int' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE year IS NULL) AS null_count FROM distributor_seasonality
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'month' AS column_name, CAST(3 AS INTEGER) AS position, 'int' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE month IS NULL) AS null_count FROM distributor_seasonality
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'seasonality_index' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE seasonality_index IS NULL) AS null_count FROM distributor_seasonality
UNION ALL
SELECT 'holiday_list' AS table_name, 'holiday_date' AS column_name, CAST(1 AS INTEGER) AS position, 'date' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE holiday_date IS NULL) AS null_count FROM holiday_list
UNION ALL
SELECT 'holiday_list' AS table_name, 'holiday_name' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE holiday_name IS NULL) AS null_count FROM holiday_list
UNION ALL
SELECT 'holiday_list' AS table_name, 'holiday_type' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE holiday_type IS NULL) AS null_count FROM holiday_list
UNION ALL
SELECT 'poi_elements' AS table_name, 'element_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE element_id IS NULL) AS null_count FROM poi_elements
UNION ALL
SELECT 'poi_elements' AS table_name, 'element_type' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE element_type IS NULL) AS null_count FROM poi_elements
UNION ALL
SELECT 'poi_elements' AS table_name, 'lat' AS column_name, CAST(3 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE lat IS NULL OR isnan(lat)) AS null_count FROM poi_elements
UNION ALL
SELECT 'poi_elements' AS table_name, 'lon' AS column_name, CAST(4 AS INTEGER) AS position, 'double' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE lon IS NULL OR isnan(lon)) AS null_count FROM poi_elements
UNION ALL
SELECT 'poi_elements' AS table_name, 'tags' AS column_name, CAST(5 AS INTEGER) AS position, 'array<struct<k:string,v:string>>' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE tags IS NULL) AS null_count FROM poi_elements
