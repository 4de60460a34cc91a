-- Volume and distinct active outlets per calendar month, in time order.
SELECT printf('%04d-%02d', year, month) AS period,
       sum(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END) AS total_volume,
       count(DISTINCT outlet_id) AS active_outlets
FROM transaction_lines
GROUP BY year, month
ORDER BY period
