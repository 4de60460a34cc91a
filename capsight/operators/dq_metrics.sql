-- Quality metrics of one quarantine run over all sale lines.
WITH tagged AS (
    SELECT CASE WHEN outlet_id IS NULL OR volume_liters IS NULL OR isnan(volume_liters)
                     THEN 'null_mandatory_fields'
                WHEN volume_liters < 0 THEN 'negative_volume' END AS failure_reason
    FROM transaction_lines
)
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE failure_reason IS NULL) AS clean_rows,
       coalesce(count(*) FILTER (WHERE failure_reason IS NULL) / nullif(count(*), 0), 0.0)
           AS clean_ratio,
       count(*) FILTER (WHERE failure_reason = 'null_mandatory_fields') AS null_failures,
       count(*) FILTER (WHERE failure_reason = 'negative_volume') AS negative_failures
FROM tagged
