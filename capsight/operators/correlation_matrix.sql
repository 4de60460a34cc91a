-- Pearson correlation of every ordered pair of master measures.
WITH gold AS (
-- The outlet master: current registration, clean totals and POI counts, filled.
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
), counts AS (
    SELECT outlet_id,
           count(*) FILTER (WHERE poi_type = 'restaurant') AS poi_restaurant_count,
           count(*) FILTER (WHERE poi_type = 'school') AS poi_school_count,
           count(*) FILTER (WHERE poi_type = 'hospital') AS poi_hospital_count,
           count(*) FILTER (WHERE poi_type = 'cafe') AS poi_cafe_count,
           count(*) FILTER (WHERE poi_type = 'supermarket') AS poi_supermarket_count,
           count(*) FILTER (WHERE poi_type = 'bus_station') AS poi_bus_station_count,
           count(*) AS poi_total_count
    FROM pairs GROUP BY outlet_id
), current AS (
    SELECT * FROM outlet_master
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY registered_on DESC) = 1
), totals AS (
    SELECT outlet_id, sum(volume_liters) AS v, avg(volume_liters) AS a, count(*) AS n
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL AND volume_liters IS NOT NULL AND NOT isnan(volume_liters)
      AND volume_liters >= 0
    GROUP BY outlet_id
)
SELECT m.outlet_id,
       coalesce(m.outlet_name, 'Unknown') AS outlet_name,
       coalesce(m.outlet_type, 'Unknown') AS outlet_type,
       coalesce(m.outlet_size, 'Unknown') AS outlet_size,
       coalesce(m.cooler_count, 0) AS cooler_count,
       m.registered_on,
       coalesce(t.v, 0.0) AS total_historic_volume,
       coalesce(t.a, 0.0) AS avg_transaction_size,
       coalesce(t.n, 0) AS transaction_count,
       coalesce(c.poi_restaurant_count, 0) AS poi_restaurant_count,
       coalesce(c.poi_school_count, 0) AS poi_school_count,
       coalesce(c.poi_hospital_count, 0) AS poi_hospital_count,
       coalesce(c.poi_cafe_count, 0) AS poi_cafe_count,
       coalesce(c.poi_supermarket_count, 0) AS poi_supermarket_count,
       coalesce(c.poi_bus_station_count, 0) AS poi_bus_station_count,
       coalesce(c.poi_total_count, 0) AS poi_total_count
FROM current m
LEFT JOIN totals t ON t.outlet_id = m.outlet_id
LEFT JOIN counts c ON c.outlet_id = m.outlet_id
)
    SELECT 'cooler_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(cooler_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(cooler_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(cooler_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(cooler_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'cooler_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(cooler_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(cooler_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(total_historic_volume, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(total_historic_volume, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'total_historic_volume' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(total_historic_volume) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(total_historic_volume, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(avg_transaction_size, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(avg_transaction_size, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'avg_transaction_size' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(avg_transaction_size) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(avg_transaction_size, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(transaction_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(transaction_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(transaction_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(transaction_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'transaction_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(transaction_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(transaction_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_restaurant_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_restaurant_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_restaurant_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_school_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_school_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_school_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_school_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_school_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_school_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_school_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_hospital_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_hospital_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_hospital_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_hospital_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_hospital_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_cafe_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_cafe_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_cafe_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_cafe_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_cafe_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_supermarket_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_supermarket_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_supermarket_count, poi_bus_station_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'cooler_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(cooler_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, cooler_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'total_historic_volume' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(total_historic_volume) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, total_historic_volume) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'avg_transaction_size' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(avg_transaction_size) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, avg_transaction_size) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'transaction_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(transaction_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, transaction_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_restaurant_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_restaurant_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_restaurant_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_school_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_school_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_school_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_hospital_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_hospital_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_hospital_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_cafe_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_cafe_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_cafe_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_supermarket_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_supermarket_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_supermarket_count) END AS corr FROM gold
UNION ALL
    SELECT 'poi_bus_station_count' AS col_a, 'poi_bus_station_count' AS col_b,
           CASE WHEN stddev_pop(poi_bus_station_count) = 0 OR stddev_pop(poi_bus_station_count) = 0 THEN NULL
                ELSE corr(poi_bus_station_count, poi_bus_station_count) END AS corr FROM gold
