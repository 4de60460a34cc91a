-- Outlets by capped-sales flag and censoring tier.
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
), monthly AS (
    SELECT outlet_id, year, month,
           coalesce(sum(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END), 0.0) AS v,
           coalesce(sum(CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END), 0.0) AS b,
           count(CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END) AS tx
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id, year, month
), steps AS (
    SELECT *,
           CASE WHEN abs(v - lag(v) OVER w) / (lag(v) OVER w + 1e-8) < 0.05 THEN 1 ELSE 0 END AS steady
    FROM monthly
    WINDOW w AS (PARTITION BY outlet_id ORDER BY year, month)
), runs AS (
    SELECT *, sum(steady) OVER (PARTITION BY outlet_id ORDER BY year, month
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS run
    FROM steps
), series AS (
    SELECT outlet_id,
           avg(v) AS avg_monthly_volume, max(v) AS max_monthly_volume, min(v) AS min_monthly_volume,
           stddev_samp(v) AS std_monthly_volume, avg(b) AS avg_monthly_bill,
           avg(tx) AS avg_monthly_tx, count(*) AS n_active_months,
           stddev_samp(v) / (avg(v) + 1e-8) AS volume_cv,
           CAST(max(CASE WHEN run >= 3 THEN 1 ELSE 0 END) AS INTEGER) AS flatline_flag,
           CAST(CASE WHEN count(*) >= 3
                          AND count(*) FILTER (WHERE v > 0 AND round(v, 6) % 10 = 0) / count(*) > 0.6
                     THEN 1 ELSE 0 END AS INTEGER) AS round_number_flag,
           avg(v) FILTER (WHERE month = 1) AS t
    FROM runs
    GROUP BY outlet_id
), signals AS (
    SELECT *, greatest(flatline_flag, round_number_flag) AS censoring_signal,
           CASE WHEN t IS NULL THEN 1.0
                WHEN avg_monthly_volume = 0 THEN CASE WHEN t > 0 THEN 2.0 WHEN t < 0 THEN 0.5 ELSE 1.0 END
                ELSE least(greatest(t / avg_monthly_volume, 0.5), 2.0) END AS month_factor
    FROM series
), current AS (
    SELECT * FROM outlet_master
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY registered_on DESC) = 1
), cats AS (
    SELECT outlet_id, cooler_count,
           trim(outlet_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t0,
           trim(outlet_size, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s0
    FROM current
), coords AS (
    SELECT outlet_id,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon
    FROM outlet_coordinates
), repaired AS (
    SELECT outlet_id,
           CASE WHEN coalesce(lat > 70 OR lon < 10, false) THEN lon ELSE lat END AS latitude,
           CASE WHEN coalesce(lat > 70 OR lon < 10, false) THEN lat ELSE lon END AS longitude
    FROM coords
), best AS (
    SELECT outlet_id, latitude, longitude FROM repaired
    WHERE latitude BETWEEN 5.9 AND 9.9 AND longitude BETWEEN 79.5 AND 81.9
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
), dist_counts AS (
    SELECT outlet_id, distributor_id, count(*) AS n
    FROM transaction_lines WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id, distributor_id
), primary_dist AS (
    SELECT outlet_id,
           arg_min(distributor_id, (-n, distributor_id COLLATE "C"))
               FILTER (WHERE distributor_id IS NOT NULL) AS primary_distributor
    FROM dist_counts GROUP BY outlet_id
), factors AS (
    SELECT distributor_id,
           avg(CASE seasonality_index WHEN 'Favorable' THEN 1.2 WHEN 'Moderate' THEN 1.0
                                      WHEN 'Un-Favorable' THEN 0.8 ELSE 1.0 END) AS dist_factor
    FROM distributor_seasonality WHERE month = 1 GROUP BY distributor_id
), joined AS (
    SELECT c.outlet_id,
           coalesce(CASE c.t0 WHEN 'Grocry' THEN 'Grocery' WHEN 'Bakry' THEN 'Bakery' ELSE c.t0 END,
                    'Unknown') AS outlet_type,
           coalesce(CASE c.s0 WHEN 'small' THEN 'Small' ELSE c.s0 END, 'Unknown') AS outlet_size,
           coalesce(c.cooler_count, 0) AS cooler_count,
           coalesce(b.latitude, 7.5) AS latitude, coalesce(b.longitude, 80.0) AS longitude,
           coalesce(s.avg_monthly_volume, 0.0) AS avg_monthly_volume,
           coalesce(s.max_monthly_volume, 0.0) AS max_monthly_volume,
           coalesce(s.min_monthly_volume, 0.0) AS min_monthly_volume,
           coalesce(s.std_monthly_volume, 0.0) AS std_monthly_volume,
           coalesce(s.avg_monthly_bill, 0.0) AS avg_monthly_bill,
           coalesce(s.avg_monthly_tx, 0.0) AS avg_monthly_tx,
           coalesce(s.n_active_months, 0) AS n_active_months,
           coalesce(s.volume_cv, 0.0) AS volume_cv,
           coalesce(s.flatline_flag, 0) AS flatline_flag,
           coalesce(s.round_number_flag, 0) AS round_number_flag,
           coalesce(s.censoring_signal, 0) AS censoring_signal,
           coalesce(s.month_factor, 1.0) AS month_factor,
           coalesce(p.primary_distributor, 'Unknown') AS primary_distributor,
           coalesce(f.dist_factor, 1.0) AS dist_factor,
           coalesce(k.poi_restaurant_count, 0) AS poi_restaurant_count,
           coalesce(k.poi_school_count, 0) AS poi_school_count,
           coalesce(k.poi_hospital_count, 0) AS poi_hospital_count,
           coalesce(k.poi_cafe_count, 0) AS poi_cafe_count,
           coalesce(k.poi_supermarket_count, 0) AS poi_supermarket_count,
           coalesce(k.poi_bus_station_count, 0) AS poi_bus_station_count
    FROM cats c
    LEFT JOIN best b ON b.outlet_id = c.outlet_id
    LEFT JOIN signals s ON s.outlet_id = c.outlet_id
    LEFT JOIN primary_dist p ON p.outlet_id = c.outlet_id
    LEFT JOIN factors f ON f.distributor_id = p.primary_distributor
    LEFT JOIN counts k ON k.outlet_id = c.outlet_id
), features AS (
    SELECT *,
           CAST(dense_rank() OVER (ORDER BY outlet_type COLLATE "C") - 1 AS INTEGER) AS type_code,
           CAST(CASE outlet_size WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Large' THEN 2
                                 WHEN 'Extra Large' THEN 3 ELSE 0 END AS INTEGER) AS size_code,
           CAST(dense_rank() OVER (ORDER BY primary_distributor COLLATE "C") - 1 AS INTEGER)
               AS distributor_code
    FROM joined
), scored AS (
    SELECT *,
           least(greatest((1 - least(greatest(volume_cv, 0.0), 2.0) / 2) * 0.3
                          + flatline_flag * 0.25 + round_number_flag * 0.15
                          + censoring_signal * 0.15 + (size_code / 3) * 0.15, 0.0), 1.0)
               AS constraint_score
    FROM features
), censor AS (
    SELECT *,
           CASE WHEN constraint_score > 0.7 AND censoring_signal = 1 THEN 1.05 * max_monthly_volume
                WHEN constraint_score > 0.5 THEN 1.15 * max_monthly_volume
                WHEN constraint_score > 0.3 THEN 1.30 * max_monthly_volume END AS censoring_threshold
    FROM scored
)
SELECT count(*) FILTER (WHERE flatline_flag = 1) AS flatline_outlets,
       count(*) FILTER (WHERE round_number_flag = 1) AS round_number_outlets,
       count(*) FILTER (WHERE censoring_signal = 1) AS signal_outlets,
       count(*) FILTER (WHERE constraint_score > 0.7 AND censoring_signal = 1) AS hard_censored,
       count(*) FILTER (WHERE constraint_score > 0.3 AND constraint_score <= 0.7) AS soft_censored,
       count(*) FILTER (WHERE censoring_threshold IS NOT NULL) AS censored,
       count(*) FILTER (WHERE censoring_threshold IS NULL) AS uncensored,
       count(*) AS total_outlets
FROM censor
