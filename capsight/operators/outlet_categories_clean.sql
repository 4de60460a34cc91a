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
