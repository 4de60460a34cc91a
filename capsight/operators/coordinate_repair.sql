-- One location per registered outlet: best in-box repaired pair, else the default point.
WITH coords AS (
    SELECT outlet_id,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon
    FROM outlet_coordinates
), flagged AS (
    SELECT outlet_id, lat, lon, coalesce(lat > 70 OR lon < 10, false) AS swapped FROM coords
), repaired AS (
    SELECT outlet_id, swapped,
           CASE WHEN swapped THEN lon ELSE lat END AS latitude,
           CASE WHEN swapped THEN lat ELSE lon END AS longitude
    FROM flagged
), best AS (
    SELECT outlet_id, latitude, longitude, swapped
    FROM repaired
    WHERE latitude BETWEEN 5.9 AND 9.9 AND longitude BETWEEN 79.5 AND 81.9
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude, swapped) = 1
)
SELECT ids.outlet_id,
       coalesce(best.latitude, 7.5) AS latitude,
       coalesce(best.longitude, 80.0) AS longitude,
       CASE WHEN best.outlet_id IS NULL THEN 'imputed'
            WHEN best.swapped THEN 'swapped' ELSE 'ok' END AS gps_status
FROM (SELECT DISTINCT outlet_id FROM outlet_master) ids
LEFT JOIN best ON best.outlet_id = ids.outlet_id
