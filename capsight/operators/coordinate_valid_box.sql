-- Registered outlets whose best repaired pair lies in the service box.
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
)
SELECT outlet_id, latitude, longitude
FROM repaired
WHERE latitude BETWEEN 5.9 AND 9.9 AND longitude BETWEEN 79.5 AND 81.9
  AND outlet_id IN (SELECT outlet_id FROM outlet_master)
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
