-- Runs of months without sales, found by listing every month of every outlet.
WITH months AS (
    SELECT outlet_id, year * 12 + month - 1 AS place,
           coalesce(sum(volume_liters) FILTER (WHERE NOT isnan(volume_liters)), 0.0) AS volume,
           coalesce(bool_or(volume_liters > 0 AND NOT isnan(volume_liters)), false) AS sells
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
    GROUP BY ALL
), selling AS (
    SELECT outlet_id, place, volume FROM months WHERE sells
), silent AS (
    SELECT o.outlet_id, t.place
    FROM (SELECT outlet_id, min(place) AS first FROM selling GROUP BY ALL) o,
         (SELECT unnest(range((SELECT min(place) FROM months), (SELECT max(place) FROM months) + 1)) AS place) t
    WHERE t.place > o.first
    EXCEPT SELECT outlet_id, place FROM selling
), runs AS (
    SELECT outlet_id, min(place) AS first, max(place) AS last
    FROM (SELECT outlet_id, place, place - row_number() OVER (PARTITION BY outlet_id ORDER BY place) AS run FROM silent)
    GROUP BY outlet_id, run
)
SELECT r.outlet_id, (first // 12)::INTEGER AS year, (first % 12 + 1)::INTEGER AS month,
       (last - first + 1)::INTEGER AS gap_months, a.place IS NOT NULL AS resumed,
       b.volume AS volume_before, a.volume AS volume_after
FROM runs r
JOIN selling b ON b.outlet_id = r.outlet_id AND b.place = r.first - 1
LEFT JOIN selling a ON a.outlet_id = r.outlet_id AND a.place = r.last + 1
