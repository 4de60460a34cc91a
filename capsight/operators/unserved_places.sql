-- Grid cells with places of interest farther than one kilometre from every outlet.
WITH pois AS (
    SELECT DISTINCT ON (element_id) element_id,
           coalesce(nullif(amenity, ''), nullif(shop, ''), nullif(tourism, '')) AS poi_type, lat, lon
    FROM (
        SELECT element_id, lat, lon,
               list_filter(tags, lambda t: t.k = 'amenity')[1].v AS amenity,
               list_filter(tags, lambda t: t.k = 'shop')[1].v AS shop,
               list_filter(tags, lambda t: t.k = 'tourism')[1].v AS tourism
        FROM poi_elements
    )
    WHERE lat BETWEEN 5.9 AND 9.9 AND lon BETWEEN 79.5 AND 82.0
      AND (coalesce(contains(amenity, 'school') OR contains(amenity, 'hospital')
                    OR contains(amenity, 'bus_station') OR contains(amenity, 'marketplace')
                    OR contains(amenity, 'restaurant') OR contains(amenity, 'cafe')
                    OR contains(amenity, 'bar') OR contains(amenity, 'hotel'), false)
           OR coalesce(contains(shop, 'supermarket') OR contains(shop, 'convenience'), false)
           OR coalesce(tourism = 'attraction', false))
), poi_pts AS (
    SELECT element_id, lat AS plat, lon AS plon FROM pois WHERE lon <= 81.9
), valid AS (
    SELECT outlet_id, CASE WHEN swapped THEN lon ELSE lat END AS plat, CASE WHEN swapped THEN lat ELSE lon END AS plon
    FROM (SELECT outlet_id, lat, lon, coalesce(lat > 70 OR lon < 10, false) AS swapped
          FROM (SELECT outlet_id, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
                       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon FROM outlet_coordinates))
), outlet_pts AS (
    SELECT * FROM valid
    WHERE plat BETWEEN 5.9 AND 9.9 AND plon BETWEEN 79.5 AND 81.9
      AND outlet_id IN (SELECT outlet_id FROM outlet_master)
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY plat, plon) = 1
), poi_pts_geo AS (
    SELECT *, radians(plat) AS phi, radians(plon - 81.0) AS lam FROM poi_pts
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND NOT isnan(plat) AND NOT isnan(plon)
      AND abs(plon - 81.0) <= 10.0 AND abs(plat) < 90.0
), poi_pts_terms AS (
    SELECT *, 6378137.0 / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, tan(phi) ^ 2 AS tt,
           ep2 * cos(phi) ^ 2 AS cc, lam * cos(phi) AS aa,
           6378137.0 * ((1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256) * phi
                        - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * phi)
                        + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * phi)
                        - (35 * e2 ^ 3 / 3072) * sin(6 * phi)) AS mm
    FROM poi_pts_geo, (SELECT f * (2 - f) AS e2, f * (2 - f) / (1 - f * (2 - f)) AS ep2
                     FROM (SELECT 1 / 298.257223563 AS f))
), poi_pts_xy AS (
    SELECT *,
           500000.0 + 0.9996 * nu * (aa + (1 - tt + cc) * aa ^ 3 / 6
               + (5 - 18 * tt + tt ^ 2 + 72 * cc - 58 * ep2) * aa ^ 5 / 120) AS x,
           0.9996 * (mm + nu * tan(phi) * (aa ^ 2 / 2 + (5 - tt + 9 * cc + 4 * cc ^ 2) * aa ^ 4 / 24
               + (61 - 58 * tt + tt ^ 2 + 600 * cc - 330 * ep2) * aa ^ 6 / 720)) AS y
    FROM poi_pts_terms
), outlet_pts_geo AS (
    SELECT *, radians(plat) AS phi, radians(plon - 81.0) AS lam FROM outlet_pts
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND NOT isnan(plat) AND NOT isnan(plon)
      AND abs(plon - 81.0) <= 10.0 AND abs(plat) < 90.0
), outlet_pts_terms AS (
    SELECT *, 6378137.0 / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, tan(phi) ^ 2 AS tt,
           ep2 * cos(phi) ^ 2 AS cc, lam * cos(phi) AS aa,
           6378137.0 * ((1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256) * phi
                        - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * phi)
                        + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * phi)
                        - (35 * e2 ^ 3 / 3072) * sin(6 * phi)) AS mm
    FROM outlet_pts_geo, (SELECT f * (2 - f) AS e2, f * (2 - f) / (1 - f * (2 - f)) AS ep2
                     FROM (SELECT 1 / 298.257223563 AS f))
), outlet_pts_xy AS (
    SELECT *,
           500000.0 + 0.9996 * nu * (aa + (1 - tt + cc) * aa ^ 3 / 6
               + (5 - 18 * tt + tt ^ 2 + 72 * cc - 58 * ep2) * aa ^ 5 / 120) AS x,
           0.9996 * (mm + nu * tan(phi) * (aa ^ 2 / 2 + (5 - tt + 9 * cc + 4 * cc ^ 2) * aa ^ 4 / 24
               + (61 - 58 * tt + tt ^ 2 + 600 * cc - 330 * ep2) * aa ^ 6 / 720)) AS y
    FROM outlet_pts_terms
), nearest AS (
    SELECT p.element_id, any_value(p.plat) AS lat, any_value(p.plon) AS lon,
           min(sqrt((o.x - p.x) ^ 2 + (o.y - p.y) ^ 2)) AS away
    FROM poi_pts_xy p LEFT JOIN outlet_pts_xy o ON true
    GROUP BY p.element_id
)
SELECT greatest(ceil(round((lat - 5.9) / 0.01, 9)) - 1, 0)::INTEGER AS lat_bin,
       greatest(ceil(round((lon - 79.5) / 0.01, 9)) - 1, 0)::INTEGER AS lon_bin,
       count(*) AS places, count(*) FILTER (WHERE away IS NULL OR away > 1000) AS unserved_places,
       min(away) FILTER (WHERE away > 1000) AS nearest_outlet_m
FROM nearest
GROUP BY ALL
HAVING unserved_places > 0
