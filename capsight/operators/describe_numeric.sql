-- Summary statistics of every numeric column of the sale, register and location tables.
SELECT 'transaction_lines' AS table_name, 'outlet_id' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(outlet_id AS DOUBLE) AS x FROM transaction_lines)
UNION ALL
SELECT 'transaction_lines' AS table_name, 'year' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(year AS DOUBLE) AS x FROM transaction_lines)
UNION ALL
SELECT 'transaction_lines' AS table_name, 'month' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(month AS DOUBLE) AS x FROM transaction_lines)
UNION ALL
SELECT 'transaction_lines' AS table_name, 'volume_liters' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS DOUBLE) AS x FROM transaction_lines)
UNION ALL
SELECT 'transaction_lines' AS table_name, 'total_bill_value' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS DOUBLE) AS x FROM transaction_lines)
UNION ALL
SELECT 'outlet_master' AS table_name, 'outlet_id' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(outlet_id AS DOUBLE) AS x FROM outlet_master)
UNION ALL
SELECT 'outlet_master' AS table_name, 'cooler_count' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(cooler_count AS DOUBLE) AS x FROM outlet_master)
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'outlet_id' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(outlet_id AS DOUBLE) AS x FROM outlet_coordinates)
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'latitude' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS DOUBLE) AS x FROM outlet_coordinates)
UNION ALL
SELECT 'outlet_coordinates' AS table_name, 'longitude' AS column_name, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS stddev, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (SELECT CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS DOUBLE) AS x FROM outlet_coordinates)
