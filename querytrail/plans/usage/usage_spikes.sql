-- Each day's count against the median of the seven calendar days before it.
WITH days AS (
    SELECT warehouse_id, query_start_time::DATE AS start_day, count(*) AS queries
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND query_start_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT days.*, quantile_disc(coalesce(earlier.queries, 0), 0.5) AS median
    FROM (SELECT *, unnest(range(1, 8))::INTEGER AS back FROM days) AS weeks
    JOIN days USING (warehouse_id, start_day)
    LEFT JOIN days AS earlier ON earlier.warehouse_id = days.warehouse_id AND earlier.start_day = days.start_day - back
    GROUP BY ALL
)
SELECT warehouse_id, start_day, queries,
    CASE WHEN start_day - min(start_day) OVER (PARTITION BY warehouse_id) >= 7 THEN median END AS baseline,
    coalesce(queries >= 10 AND queries > 1.5 * baseline, false) AS is_spike
FROM compared
