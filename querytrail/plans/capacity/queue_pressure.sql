-- Runs of consecutive hours under pressure.
WITH queued AS (
    SELECT warehouse_id, date_trunc('hour', query_start_time) AS hour_start,
        CASE WHEN regexp_full_match(metrics['queue_time_ms'], '[0-9]{1,15}')
            THEN metrics['queue_time_ms']::BIGINT END AS wait
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND query_start_time IS NOT NULL AND wait IS NOT NULL
),
pressed AS (
    SELECT warehouse_id, hour_start, count(*) AS queries, count(*) FILTER (wait >= 1000) AS waited, sum(wait) AS wait
    FROM queued
    GROUP BY warehouse_id, hour_start
    HAVING waited >= 2 AND 4 * waited >= queries
),
runs AS (
    SELECT *, hour_start - row_number() OVER (PARTITION BY warehouse_id ORDER BY hour_start) * INTERVAL 1 HOUR AS run
    FROM pressed
)
SELECT warehouse_id, min(hour_start) AS first_hour, count(*) AS hour_count, sum(queries)::BIGINT AS queries,
    sum(waited)::BIGINT AS waited, sum(wait)::BIGINT AS queue_ms
FROM runs
GROUP BY warehouse_id, run
