-- Outlet-month volumes without repeated lines and volumes booked in millilitres.
WITH posted AS (
    SELECT outlet_id, year, month, v, b, count(*) - 1 AS repeats
    FROM (
        SELECT outlet_id, year, month, distributor_id, recorded_at,
               CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS v,
               CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS b
        FROM transaction_lines
        WHERE outlet_id IS NOT NULL
    )
    GROUP BY outlet_id, year, month, distributor_id, recorded_at, v, b
), typical AS (
    SELECT quantile_cont(b / v, 0.5) AS price FROM posted WHERE v > 0 AND b > 0
), judged AS (
    SELECT posted.*, coalesce(v > 0 AND b > 0 AND b / v < price * 0.01, false) AS slipped
    FROM posted, typical
)
SELECT outlet_id, year, month,
       coalesce(sum(v * (repeats + 1)), 0.0) AS booked_volume,
       coalesce(sum(CASE WHEN slipped THEN v / 1000 ELSE v END), 0.0) AS restated_volume,
       sum(repeats)::BIGINT AS repeated_lines,
       count(*) FILTER (WHERE slipped) AS slipped_postings
FROM judged
GROUP BY outlet_id, year, month
