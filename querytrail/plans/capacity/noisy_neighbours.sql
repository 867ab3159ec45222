-- Joins every long query to the queries that start while it runs.
WITH queries AS (
    SELECT query_id, warehouse_id, user_id, query_start_time, query_end_time,
        CASE WHEN regexp_full_match(metrics['queue_time_ms'], '[0-9]{1,15}')
            THEN metrics['queue_time_ms']::BIGINT END AS wait
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND user_id IS NOT NULL AND query_start_time IS NOT NULL
)
SELECT query_id, warehouse_id, user_id, query_start_time, query_end_time, neighbours, waited, waited_ms
FROM (SELECT * FROM queries WHERE query_end_time >= query_start_time + INTERVAL 10 MINUTE) AS long_query,
LATERAL (
    SELECT count(*) AS neighbours, count(*) FILTER (other.wait >= 1000) AS waited,
        coalesce(sum(other.wait) FILTER (other.wait >= 1000), 0)::BIGINT AS waited_ms
    FROM queries AS other
    WHERE other.warehouse_id = long_query.warehouse_id AND other.user_id <> long_query.user_id
        AND other.query_start_time >= long_query.query_start_time
        AND other.query_start_time < long_query.query_end_time
)
