-- Validly located outlets in UTM zone 44 north metres.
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
    SELECT outlet_id, latitude AS plat, longitude AS plon
    FROM repaired
    WHERE latitude BETWEEN 5.9 AND 9.9 AND longitude BETWEEN 79.5 AND 81.9
      AND outlet_id IN (SELECT outlet_id FROM outlet_master)
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
), valid_geo AS (
    SELECT *, radians(plat) AS phi, radians(plon - 81.0) AS lam FROM valid
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND NOT isnan(plat) AND NOT isnan(plon)
      AND abs(plon - 81.0) <= 10.0 AND abs(plat) < 90.0
), valid_terms AS (
    SELECT *, 6378137.0 / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, tan(phi) ^ 2 AS tt,
           ep2 * cos(phi) ^ 2 AS cc, lam * cos(phi) AS aa,
           6378137.0 * ((1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256) * phi
                        - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * phi)
                        + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * phi)
                        - (35 * e2 ^ 3 / 3072) * sin(6 * phi)) AS mm
    FROM valid_geo, (SELECT f * (2 - f) AS e2, f * (2 - f) / (1 - f * (2 - f)) AS ep2
                     FROM (SELECT 1 / 298.257223563 AS f))
), valid_xy AS (
    SELECT *,
           500000.0 + 0.9996 * nu * (aa + (1 - tt + cc) * aa ^ 3 / 6
               + (5 - 18 * tt + tt ^ 2 + 72 * cc - 58 * ep2) * aa ^ 5 / 120) AS x,
           0.9996 * (mm + nu * tan(phi) * (aa ^ 2 / 2 + (5 - tt + 9 * cc + 4 * cc ^ 2) * aa ^ 4 / 24
               + (61 - 58 * tt + tt ^ 2 + 600 * cc - 330 * ep2) * aa ^ 6 / 720)) AS y
    FROM valid_terms
)
SELECT outlet_id, x, y FROM valid_xy
