-- Every record with timestamps in place of epoch milliseconds.
WITH typed AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
)
SELECT record_id, query_id, status, query_text, query_start_time, execution_end_time, query_end_time, user_id,
    user_name, spark_ui_url, warehouse_id, error_message, rows_produced, is_final, duration,
    executed_as_user_id, executed_as_user_name, plans_state, statement_type,
    metrics['read_bytes'] AS read_bytes, channel_used['name'] AS channel_name,
    cardinality(metrics)::INTEGER AS metric_count
FROM typed
