-- The distributor with the most lines of each outlet, ties to the smallest id.
WITH counted AS (
    SELECT outlet_id, distributor_id, count(*) AS n
    FROM transaction_lines
    WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id, distributor_id
)
SELECT outlet_id,
       arg_min(distributor_id, (-n, distributor_id COLLATE "C"))
           FILTER (WHERE distributor_id IS NOT NULL) AS primary_distributor
FROM counted
GROUP BY outlet_id
