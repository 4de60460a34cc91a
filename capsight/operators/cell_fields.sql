-- Demand, density and intensity of each occupied cell, scaled by their maxima.
WITH coords AS (
    SELECT outlet_id,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon
    FROM outlet_coordinates
), repaired AS (
    SELECT outlet_id,
           CASE WHEN coalesce(lat > 70 OR lon < 10, false) THEN lon ELSE lat END AS latitude,
           CASE WHEN coalesce(lat > 70 OR lon < 10, false) THEN lat ELSE lon END AS longitude
    FROM coords
), valid AS (
    SELECT outlet_id, latitude, longitude
    FROM repaired
    WHERE latitude BETWEEN 5.9 AND 9.9 AND longitude BETWEEN 79.5 AND 81.9
      AND outlet_id IN (SELECT outlet_id FROM outlet_master)
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
), binned AS (
    SELECT outlet_id, latitude, longitude,
           CAST(greatest(ceil(round((latitude - 5.9) / 0.01, 9)) - 1, 0) AS INTEGER) AS lat_bin,
           CAST(greatest(ceil(round((longitude - 79.5) / 0.01, 9)) - 1, 0) AS INTEGER) AS lon_bin
    FROM valid
), current AS (
    SELECT * FROM outlet_master
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY registered_on DESC) = 1
), totals AS (
    SELECT outlet_id, sum(volume_liters) AS v, avg(volume_liters) AS a
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL AND volume_liters IS NOT NULL AND NOT isnan(volume_liters)
      AND volume_liters >= 0
    GROUP BY outlet_id
), gold AS (
    SELECT m.outlet_id, coalesce(m.cooler_count, 0) AS cooler_count,
           coalesce(t.v, 0.0) AS total_historic_volume, coalesce(t.a, 0.0) AS avg_transaction_size
    FROM current m LEFT JOIN totals t ON t.outlet_id = m.outlet_id
), per_cell AS (
    SELECT lat_bin, lon_bin, count(*) AS outlets,
           coalesce(sum(g.total_historic_volume), 0.0) AS total_volume
    FROM binned b LEFT JOIN gold g ON g.outlet_id = b.outlet_id
    GROUP BY lat_bin, lon_bin
), maxima AS (
    SELECT max(total_volume) AS mv, max(outlets) AS mo, max(total_volume / outlets) AS mr
    FROM per_cell
), fields AS (
    SELECT lat_bin, lon_bin, outlets, total_volume,
           total_volume / CASE WHEN mv > 0 THEN mv ELSE 1 END AS cell_demand_a,
           outlets / CASE WHEN mo > 0 THEN mo ELSE 1 END AS cell_density_b,
           (total_volume / outlets) / CASE WHEN mr > 0 THEN mr ELSE 1 END AS cell_intensity
    FROM per_cell, maxima
)
SELECT * FROM fields
