-- Each query's share of its warehouse's hour, summed by team.
WITH charged AS (
    SELECT team, warehouse_id, duration,
        units_per_hour * duration / sum(duration) OVER (PARTITION BY warehouse_id, date_trunc('hour', query_start_time))
            AS units
    FROM query_history JOIN warehouses USING (warehouse_id) LEFT JOIN workspace_users USING (user_id)
    WHERE date_trunc('month', query_start_time) = TIMESTAMPTZ '2025-03-01 00:00:00+00'
        AND duration > 0 AND isfinite(units_per_hour) AND units_per_hour > 0
)
SELECT team, warehouse_id, count(*) AS queries, sum(duration)::BIGINT AS total_duration, sum(units) AS units
FROM charged
GROUP BY ALL
