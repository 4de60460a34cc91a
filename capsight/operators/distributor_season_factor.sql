-- Mean season score of each distributor's target-month (January) labels.
SELECT distributor_id,
       avg(CASE seasonality_index WHEN 'Favorable' THEN 1.2 WHEN 'Moderate' THEN 1.0
                                  WHEN 'Un-Favorable' THEN 0.8 ELSE 1.0 END) AS dist_factor
FROM distributor_seasonality
WHERE month = 1
GROUP BY distributor_id
