-- Top ten values of every text column with fewer than thirty distinct values.
WITH counted AS (
SELECT 'transaction_lines' AS table_name, 'distributor_id' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT distributor_id) FROM transaction_lines) AS distinct_values
FROM (SELECT distributor_id AS value FROM transaction_lines WHERE distributor_id IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_name' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT outlet_name) FROM outlet_master) AS distinct_values
FROM (SELECT outlet_name AS value FROM outlet_master WHERE outlet_name IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_type' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT outlet_type) FROM outlet_master) AS distinct_values
FROM (SELECT outlet_type AS value FROM outlet_master WHERE outlet_type IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_size' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT outlet_size) FROM outlet_master) AS distinct_values
FROM (SELECT outlet_size AS value FROM outlet_master WHERE outlet_size IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'distributor_id' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT distributor_id) FROM distributor_seasonality) AS distinct_values
FROM (SELECT distributor_id AS value FROM distributor_seasonality WHERE distributor_id IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'distributor_seasonality' AS table_name, 'seasonality_index' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT seasonality_index) FROM distributor_seasonality) AS distinct_values
FROM (SELECT seasonality_index AS value FROM distributor_seasonality WHERE seasonality_index IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'holiday_list' AS table_name, 'holiday_name' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT holiday_name) FROM holiday_list) AS distinct_values
FROM (SELECT holiday_name AS value FROM holiday_list WHERE holiday_name IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'holiday_list' AS table_name, 'holiday_type' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT holiday_type) FROM holiday_list) AS distinct_values
FROM (SELECT holiday_type AS value FROM holiday_list WHERE holiday_type IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'poi_elements' AS table_name, 'element_type' AS column_name, value, count(*) AS frequency,
       (SELECT count(DISTINCT element_type) FROM poi_elements) AS distinct_values
FROM (SELECT element_type AS value FROM poi_elements WHERE element_type IS NOT NULL) GROUP BY value
)
SELECT table_name, column_name, distinct_values, CAST(rank AS INTEGER) AS rank, value, frequency
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                                   ORDER BY frequency DESC, value COLLATE "C") AS rank
      FROM counted WHERE distinct_values < 30)
WHERE rank <= 10
