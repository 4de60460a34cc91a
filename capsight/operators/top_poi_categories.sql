-- The twelve POI types with the highest mean count per registered outlet.
WITH pairs AS (
-- Outlet and POI pairs within one kilometre, by raw outlet locations.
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
    SELECT element_id, poi_type, lat AS plat, lon AS plon FROM pois
), outlet_pts AS (
    SELECT outlet_id, latitude AS plat, longitude AS plon FROM outlet_coordinates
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
), pairs AS (
    SELECT o.outlet_id, p.element_id, any_value(p.poi_type) AS poi_type,
           min(sqrt((o.x - p.x) ^ 2 + (o.y - p.y) ^ 2)) AS distance_m
    FROM outlet_pts_xy o JOIN poi_pts_xy p
      ON abs(o.x - p.x) <= 1000 AND abs(o.y - p.y) <= 1000
    WHERE sqrt((o.x - p.x) ^ 2 + (o.y - p.y) ^ 2) <= 1000
    GROUP BY o.outlet_id, p.element_id
)
SELECT outlet_id, element_id, poi_type, distance_m FROM pairs
), outlets AS (
    SELECT count(DISTINCT outlet_id) AS n FROM outlet_master
), means AS (
    SELECT poi_type, count(*) / any_value(outlets.n) AS mean_count FROM pairs, outlets
    GROUP BY poi_type
)
SELECT CAST(row_number() OVER (ORDER BY mean_count DESC, poi_type COLLATE "C") AS INTEGER) AS rank,
       poi_type, mean_count
FROM means
QUALIFY rank <= 12
