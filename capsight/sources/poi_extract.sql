-- Retail-relevant points of interest in the box, one type each.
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
)
SELECT element_id, poi_type, lat, lon FROM pois
