-- The records shown at the time of the load that start within its seven-day backfill.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_id, status, query_text, query_start_time, execution_end_time, query_end_time, user_id, user_name,
    spark_ui_url, warehouse_id, error_message, rows_produced, is_final, duration, executed_as_user_id,
    executed_as_user_name, plans_state, statement_type, metrics['read_bytes'] AS read_bytes,
    channel_used['name'] AS channel_name
FROM shown
WHERE query_start_time BETWEEN TIMESTAMPTZ '2025-03-28 00:00:00+00' AND TIMESTAMPTZ '2025-04-04 12:00:00+00'
