-- Cells within five Manhattan steps of an occupied cell.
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
), offsets AS (
    SELECT a.di, b.dj, 6 - abs(a.di) - abs(b.dj) AS w
    FROM range(-5, 6) a(di), range(-5, 6) b(dj)
    WHERE abs(a.di) + abs(b.dj) <= 5
), footprint AS (
    SELECT DISTINCT o.lat_bin + f.di AS lat_bin, o.lon_bin + f.dj AS lon_bin
    FROM (SELECT DISTINCT lat_bin, lon_bin FROM binned) o, offsets f
    WHERE o.lat_bin + f.di BETWEEN 0 AND 399 AND o.lon_bin + f.dj BETWEEN 0 AND 239
)
SELECT * FROM footprint
