-- Either capped-sales flag.
WITH monthly AS (
    SELECT outlet_id, year, month,
           coalesce(sum(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END), 0.0) AS v,
           coalesce(sum(CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END), 0.0) AS b,
           count(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END) AS tx
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id, year, month
), steps AS (
    SELECT *,
           CASE WHEN abs(v - lag(v) OVER w) / (lag(v) OVER w + 1e-8) < 0.05 THEN 1 ELSE 0 END AS steady
    FROM monthly
    WINDOW w AS (PARTITION BY outlet_id ORDER BY year, month)
), runs AS (
    SELECT *, sum(steady) OVER (PARTITION BY outlet_id ORDER BY year, month
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS run
    FROM steps
), series AS (
    SELECT outlet_id,
           avg(v) AS avg_monthly_volume, max(v) AS max_monthly_volume, min(v) AS min_monthly_volume,
           stddev_samp(v) AS std_monthly_volume, avg(b) AS avg_monthly_bill,
           avg(tx) AS avg_monthly_tx, count(*) AS n_active_months,
           stddev_samp(v) / (avg(v) + 1e-8) AS volume_cv,
           CAST(max(CASE WHEN run >= 3 THEN 1 ELSE 0 END) AS INTEGER) AS flatline_flag,
           CAST(CASE WHEN count(*) >= 3
                          AND count(*) FILTER (WHERE v > 0 AND round(v, 6) % 10 = 0) / count(*) > 0.6
                     THEN 1 ELSE 0 END AS INTEGER) AS round_number_flag,
           avg(v) FILTER (WHERE month = 1) AS t
    FROM runs
    GROUP BY outlet_id
), signals AS (
    SELECT *, greatest(flatline_flag, round_number_flag) AS censoring_signal,
           CASE WHEN t IS NULL THEN 1.0
                WHEN avg_monthly_volume = 0 THEN CASE WHEN t > 0 THEN 2.0 WHEN t < 0 THEN 0.5 ELSE 1.0 END
                ELSE least(greatest(t / avg_monthly_volume, 0.5), 2.0) END AS month_factor
    FROM series
)
SELECT outlet_id, flatline_flag, round_number_flag, censoring_signal FROM signals
