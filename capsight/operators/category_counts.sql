-- Outlets per cleaned type (by count) and per size (in natural order).
WITH cats AS (
-- Current registration of each outlet with trimmed, respelled type and size.
WITH current AS (
    SELECT outlet_id, outlet_type, outlet_size
    FROM outlet_master
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY registered_on DESC) = 1
), trimmed AS (
    SELECT outlet_id,
           trim(outlet_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t,
           trim(outlet_size, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
    FROM current
)
SELECT outlet_id,
       CASE t WHEN 'Grocry' THEN 'Grocery' WHEN 'Bakry' THEN 'Bakery' ELSE t END AS outlet_type,
       CASE s WHEN 'small' THEN 'Small' ELSE s END AS outlet_size
FROM trimmed
), types AS (
    SELECT outlet_type AS value, count(*) AS outlets FROM cats
    WHERE outlet_type IS NOT NULL GROUP BY outlet_type
), sizes(value, rank) AS (
    VALUES ('Small', 1), ('Medium', 2), ('Large', 3), ('Extra Large', 4)
)
SELECT 'outlet_type' AS attribute, value, outlets,
       CAST(row_number() OVER (ORDER BY outlets DESC, value COLLATE "C") AS INTEGER) AS rank
FROM types
UNION ALL
SELECT 'outlet_size', s.value, count(c.outlet_id), CAST(s.rank AS INTEGER)
FROM sizes s LEFT JOIN cats c ON c.outlet_size = s.value
GROUP BY s.value, s.rank
