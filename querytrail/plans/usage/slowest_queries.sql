-- The five longest queries of each warehouse and day.
WITH queries AS (
    SELECT warehouse_id, query_start_time::DATE AS start_day, query_id, max(duration) AS duration
    FROM query_history
    WHERE query_id IS NOT NULL AND warehouse_id IS NOT NULL AND query_start_time IS NOT NULL AND duration > 0
    GROUP BY ALL
)
SELECT warehouse_id, start_day,
    (row_number() OVER (PARTITION BY warehouse_id, start_day ORDER BY duration DESC, query_id))::INTEGER AS place,
    query_id, duration, duration / sum(duration) OVER (PARTITION BY warehouse_id, start_day) AS day_share
FROM queries
QUALIFY place <= 5
