-- Sum, mean and count of the clean lines of each outlet.
SELECT outlet_id,
       sum(volume_liters) AS total_historic_volume,
       avg(volume_liters) AS avg_transaction_size,
       count(*) AS transaction_count
FROM transaction_lines
WHERE outlet_id IS NOT NULL AND volume_liters IS NOT NULL AND NOT isnan(volume_liters)
  AND volume_liters >= 0
GROUP BY outlet_id
