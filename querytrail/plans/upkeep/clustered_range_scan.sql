-- The same range, filtered from the unclustered table.
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration,
    metrics['read_bytes'] AS read_bytes
FROM query_history
WHERE query_start_time >= TIMESTAMPTZ '2025-03-17 09:30:00+00'
    AND query_start_time < TIMESTAMPTZ '2025-03-19 15:00:00+00'
