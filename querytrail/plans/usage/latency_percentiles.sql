-- Percentiles picked from each group's sorted durations.
SELECT warehouse_id, statement_type, count(*) AS queries,
    list(duration ORDER BY duration)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_ms,
    list(duration ORDER BY duration)[(99 * count(*) + 99) // 100] AS p99_ms,
    max(duration) AS max_ms
FROM query_history
WHERE status = 'FINISHED' AND duration >= 0
GROUP BY ALL
