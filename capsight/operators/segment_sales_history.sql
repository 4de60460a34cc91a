-- Monthly sales by the outlet type and size registered at the time.
WITH months AS (
    SELECT outlet_id, year, month,
           coalesce(sum(volume_liters) FILTER (WHERE NOT isnan(volume_liters)), 0.0) AS volume
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
    GROUP BY ALL
), labelled AS (
    SELECT m.year, m.month, m.volume,
           trim(r.outlet_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t,
           trim(r.outlet_size, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
    FROM months m LEFT JOIN outlet_master r ON r.outlet_id = m.outlet_id
    QUALIFY row_number() OVER (
        PARTITION BY m.outlet_id, m.year, m.month
        ORDER BY (year(r.registered_on) * 12 + month(r.registered_on)) <= m.year * 12 + m.month DESC,
                 CASE WHEN (year(r.registered_on) * 12 + month(r.registered_on)) <= m.year * 12 + m.month
                      THEN -epoch(r.registered_on) ELSE epoch(r.registered_on) END) = 1
)
SELECT year, month,
       coalesce(CASE t WHEN 'Grocry' THEN 'Grocery' WHEN 'Bakry' THEN 'Bakery' ELSE t END, 'Unknown') AS outlet_type,
       coalesce(CASE s WHEN 'small' THEN 'Small' ELSE s END, 'Unknown') AS outlet_size,
       count(*) AS outlets, sum(volume) AS volume
FROM labelled
GROUP BY ALL
