-- Share of each outlet's clean volume in months with a public holiday.
WITH clean AS (
    SELECT outlet_id, year, month, volume_liters AS v
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL AND volume_liters >= 0 AND NOT isnan(volume_liters)
), days AS (
    SELECT year(holiday_date) AS year, month(holiday_date) AS month, count(DISTINCT holiday_date) AS days
    FROM holiday_list
    GROUP BY ALL
)
SELECT outlet_id, sum(v) AS total_volume,
       coalesce(sum(v) FILTER (WHERE days > 0), 0) / nullif(sum(v), 0) AS holiday_month_factor,
       sum(v * coalesce(days, 0)) / nullif(sum(v), 0) AS mean_holiday_days
FROM clean LEFT JOIN days USING (year, month)
GROUP BY outlet_id
