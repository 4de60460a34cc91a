-- The five register rows with the smallest outlet ids.
SELECT CAST(row_number() OVER (ORDER BY outlet_id, registered_on DESC) AS INTEGER) AS position, *
FROM outlet_master
ORDER BY outlet_id, registered_on DESC
LIMIT 5
