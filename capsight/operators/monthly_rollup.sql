-- Outlet-month totals over every line with an outlet, NaN as null.
WITH lines AS (
    SELECT outlet_id, year, month,
           CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS v,
           CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS b
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
)
SELECT outlet_id, year, month,
       coalesce(sum(v), 0.0) AS monthly_vol,
       coalesce(sum(b), 0.0) AS monthly_bill,
       count(v) AS monthly_tx
FROM lines
GROUP BY outlet_id, year, month
