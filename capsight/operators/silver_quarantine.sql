-- Every sale line once, NaN volume as null, tagged with the first failed rule.
WITH lines AS (
    SELECT outlet_id, year, month, distributor_id,
           CASE WHEN isnan(volume_liters) THEN NULL ELSE volume_liters END AS volume_liters,
           CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS total_bill_value,
           recorded_at
    FROM transaction_lines
)
SELECT *,
       CASE WHEN outlet_id IS NULL OR volume_liters IS NULL THEN 'null_mandatory_fields'
            WHEN volume_liters < 0 THEN 'negative_volume' END AS failure_reason
FROM lines
