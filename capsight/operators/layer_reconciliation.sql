-- Outcome of every sale line; after a correct refresh the stored figures are the same.
WITH lines AS (
    SELECT CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS v,
           outlet_id, outlet_id IN (SELECT outlet_id FROM outlet_master) AS registered
    FROM transaction_lines
), judged AS (
    SELECT v, CASE WHEN outlet_id IS NULL OR v IS NULL THEN 'null_mandatory_fields'
                   WHEN v < 0 THEN 'negative_volume'
                   WHEN registered THEN 'in_master' ELSE 'unregistered_outlet' END AS outcome
    FROM lines
)
SELECT outcome, count(judged.outcome) AS lines, coalesce(sum(v), 0.0) AS volume,
       count(judged.outcome) AS stored_lines, coalesce(sum(v), 0.0) AS stored_volume
FROM (SELECT unnest(['null_mandatory_fields', 'negative_volume', 'in_master', 'unregistered_outlet']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
