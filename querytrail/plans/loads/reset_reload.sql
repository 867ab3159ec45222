-- Nothing stored survives a reset: the table holds just the backfill from 24 hours before midnight.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration
FROM shown
WHERE query_start_time BETWEEN TIMESTAMPTZ '2025-04-03 00:00:00+00' AND TIMESTAMPTZ '2025-04-04 12:00:00+00'
