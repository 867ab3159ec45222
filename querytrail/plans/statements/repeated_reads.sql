-- Looks back 60 minutes from every finished SELECT for an identical one.
WITH selects AS (
    SELECT warehouse_id, duration, metrics['result_from_cache'] IS DISTINCT FROM 'true' AS uncached,
        count(*) OVER (
            PARTITION BY warehouse_id, query_text ORDER BY epoch_us(query_start_time)
            RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
        ) > 0 AS rerun
    FROM query_history
    WHERE status = 'FINISHED' AND statement_type = 'SELECT'
        AND warehouse_id IS NOT NULL AND query_text IS NOT NULL AND query_start_time IS NOT NULL
)
SELECT warehouse_id, count(*) AS selects, count(*) FILTER (rerun) AS reruns,
    count(*) FILTER (rerun AND uncached) AS uncached_reruns,
    coalesce(sum(duration) FILTER (rerun AND uncached AND duration >= 0), 0)::BIGINT AS uncached_ms
FROM selects
GROUP BY ALL
