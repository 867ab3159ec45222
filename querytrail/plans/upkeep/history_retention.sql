-- Every row, in the archive if it starts before the later cutoff.
SELECT CASE WHEN query_start_time < TIMESTAMPTZ '2025-03-14 12:00:00+00' THEN 'archive' ELSE 'live' END AS stored_in,
    query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration,
    metrics['read_bytes'] AS read_bytes, load_tag
FROM query_history
