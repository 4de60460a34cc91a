-- Each validly located outlet with its cell's fields, contrast and pressure.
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
), steps(di, dj) AS (
    VALUES (1, 0), (-1, 0), (0, 1), (0, -1)
), touched AS (
    SELECT DISTINCT lat_bin + di AS lat_bin, lon_bin + dj AS lon_bin
    FROM fields, (SELECT * FROM steps UNION ALL SELECT 0, 0)
    WHERE lat_bin + di BETWEEN 0 AND 399 AND lon_bin + dj BETWEEN 0 AND 239
), laplacian AS (
    SELECT c.lat_bin, c.lon_bin,
           sum(coalesce(n.cell_demand_a, 0) - coalesce(own.cell_demand_a, 0)) AS laplacian_a,
           sum(coalesce(n.cell_density_b, 0) - coalesce(own.cell_density_b, 0)) AS laplacian_b
    FROM touched c
    JOIN steps s ON c.lat_bin + s.di BETWEEN 0 AND 399 AND c.lon_bin + s.dj BETWEEN 0 AND 239
    LEFT JOIN fields n ON n.lat_bin = c.lat_bin + s.di AND n.lon_bin = c.lon_bin + s.dj
    LEFT JOIN fields own ON own.lat_bin = c.lat_bin AND own.lon_bin = c.lon_bin
    GROUP BY c.lat_bin, c.lon_bin
), offsets AS (
    SELECT a.di, b.dj, 6 - abs(a.di) - abs(b.dj) AS w
    FROM range(-5, 6) a(di), range(-5, 6) b(dj)
    WHERE abs(a.di) + abs(b.dj) <= 5
), footprint AS (
    SELECT DISTINCT o.lat_bin + f.di AS lat_bin, o.lon_bin + f.dj AS lon_bin
    FROM (SELECT DISTINCT lat_bin, lon_bin FROM binned) o, offsets f
    WHERE o.lat_bin + f.di BETWEEN 0 AND 399 AND o.lon_bin + f.dj BETWEEN 0 AND 239
), pressure AS (
    SELECT c.lat_bin, c.lon_bin, sum(f.w * coalesce(n.cell_demand_a, 0)) / sum(f.w) AS demand_pressure
    FROM footprint c
    JOIN offsets f ON c.lat_bin + f.di BETWEEN 0 AND 399 AND c.lon_bin + f.dj BETWEEN 0 AND 239
    LEFT JOIN fields n ON n.lat_bin = c.lat_bin + f.di AND n.lon_bin = c.lon_bin + f.dj
    GROUP BY c.lat_bin, c.lon_bin
)
SELECT b.outlet_id, b.latitude, b.longitude, b.lat_bin, b.lon_bin,
       f.cell_demand_a, f.cell_density_b, f.cell_intensity, l.laplacian_a, p.demand_pressure
FROM binned b
JOIN fields f USING (lat_bin, lon_bin)
JOIN laplacian l USING (lat_bin, lon_bin)
JOIN pressure p USING (lat_bin, lon_bin)
