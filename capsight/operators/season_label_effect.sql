-- Mean lift of distributors' deliveries for each label of their season calendar.
WITH posted AS (
    SELECT DISTINCT outlet_id, year, month, distributor_id, recorded_at,
           CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS v,
           CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS b
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
), typical AS (
    SELECT quantile_cont(b / v, 0.5) AS price FROM posted WHERE v > 0 AND b > 0
), delivered AS (
    SELECT distributor_id, year, month,
           CASE WHEN coalesce(b > 0 AND b / v < price * 0.01, false) THEN v / 1000 ELSE v END AS litres
    FROM posted, typical
    WHERE v > 0
), lifts AS (
    SELECT CASE WHEN s.seasonality_index IN ('Favorable', 'Moderate', 'Un-Favorable')
                THEN s.seasonality_index ELSE 'other' END AS label,
           (coalesce((SELECT sum(litres) FROM delivered d WHERE d.distributor_id = s.distributor_id
                      AND d.year = s.year AND d.month = s.month), 0) / m.litres)
           / (t.litres / (SELECT sum(litres) FROM delivered)) AS lift
    FROM distributor_seasonality s
    JOIN (SELECT year, month, sum(litres) AS litres FROM delivered GROUP BY ALL) m
      ON m.year = s.year AND m.month = s.month
    JOIN (SELECT distributor_id, sum(litres) AS litres FROM delivered GROUP BY ALL) t
      ON t.distributor_id = s.distributor_id
)
SELECT label, count(*) AS entries,
       CASE label WHEN 'Favorable' THEN 1.2 WHEN 'Un-Favorable' THEN 0.8 ELSE 1.0 END::DOUBLE AS fixed_factor,
       avg(lift) AS observed_factor
FROM lifts
GROUP BY label
