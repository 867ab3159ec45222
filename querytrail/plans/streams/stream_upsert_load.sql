-- Each query's most recently published record among those with a start.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND query_start_time_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, record_id,
    is_final, error_message
FROM shown
