-- Share of each month's sale lines that had arrived after so many months.
WITH counted AS (
    SELECT year, month,
           greatest((year(recorded_at) * 12 + month(recorded_at)) - (year * 12 + month), 0)::INTEGER AS delay,
           count(*) AS lines,
           coalesce(sum(volume_liters) FILTER (WHERE NOT isnan(volume_liters)), 0.0) AS volume
    FROM transaction_lines
    GROUP BY ALL
)
SELECT year, month, delay, lines, volume,
       (sum(lines) OVER (PARTITION BY year, month ORDER BY delay))::BIGINT AS lines_so_far,
       sum(lines) OVER (PARTITION BY year, month ORDER BY delay)
       / sum(lines) OVER (PARTITION BY year, month) AS complete_share
FROM counted
