-- Counts of coordinate rows: all, swapped, outside the box after repair, valid.
WITH coords AS (
    SELECT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon
    FROM outlet_coordinates
), flagged AS (
    SELECT lat, lon, coalesce(lat > 70 OR lon < 10, false) AS swapped FROM coords
), judged AS (
    SELECT swapped,
           coalesce((CASE WHEN swapped THEN lon ELSE lat END) BETWEEN 5.9 AND 9.9
                    AND (CASE WHEN swapped THEN lat ELSE lon END) BETWEEN 79.5 AND 81.9,
                    false) AS valid
    FROM flagged
)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE swapped) AS swapped_rows,
       count(*) FILTER (WHERE NOT valid) AS outside_rows,
       count(*) FILTER (WHERE valid) AS valid_rows
FROM judged
