-- Every column of every pair of stored row and latest record, compared as text.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
pairs AS (
    SELECT
        [
            stored.status::VARCHAR, stored.query_text::VARCHAR, stored.query_start_time::VARCHAR,
            stored.execution_end_time::VARCHAR, stored.query_end_time::VARCHAR, stored.user_id::VARCHAR,
            stored.user_name::VARCHAR, stored.spark_ui_url::VARCHAR, stored.warehouse_id::VARCHAR,
            stored.error_message::VARCHAR, stored.rows_produced::VARCHAR,
            list_sort(map_entries(stored.metrics))::JSON::VARCHAR, stored.is_final::VARCHAR,
            list_sort(map_entries(stored.channel_used))::JSON::VARCHAR, stored.duration::VARCHAR,
            stored.executed_as_user_id::VARCHAR, stored.executed_as_user_name::VARCHAR,
            stored.plans_state::VARCHAR, stored.statement_type::VARCHAR
        ] AS before,
        [
            shown.status::VARCHAR, shown.query_text::VARCHAR, shown.query_start_time::VARCHAR,
            shown.execution_end_time::VARCHAR, shown.query_end_time::VARCHAR, shown.user_id::VARCHAR,
            shown.user_name::VARCHAR, shown.spark_ui_url::VARCHAR, shown.warehouse_id::VARCHAR,
            shown.error_message::VARCHAR, shown.rows_produced::VARCHAR,
            list_sort(map_entries(shown.metrics))::JSON::VARCHAR, shown.is_final::VARCHAR,
            list_sort(map_entries(shown.channel_used))::JSON::VARCHAR, shown.duration::VARCHAR,
            shown.executed_as_user_id::VARCHAR, shown.executed_as_user_name::VARCHAR,
            shown.plans_state::VARCHAR, shown.statement_type::VARCHAR
        ] AS after
    FROM query_history AS stored JOIN shown USING (query_id)
    WHERE stored.query_start_time >= TIMESTAMPTZ '2025-03-28 00:00:00+00'
),
names AS (
    SELECT unnest(range(1, 20)) AS place, unnest([
        'status', 'query_text', 'query_start_time', 'execution_end_time', 'query_end_time', 'user_id',
        'user_name', 'spark_ui_url', 'warehouse_id', 'error_message', 'rows_produced', 'metrics',
        'is_final', 'channel_used', 'duration', 'executed_as_user_id', 'executed_as_user_name',
        'plans_state', 'statement_type'
    ]) AS column_name
)
SELECT column_name,
    count(*) FILTER (before[place] IS NULL AND after[place] IS NOT NULL) AS filled,
    count(*) FILTER (before[place] IS NOT NULL AND after[place] IS NULL) AS cleared,
    count(*) FILTER (before[place] <> after[place]) AS changed,
    count(before) FILTER (before[place] IS NOT DISTINCT FROM after[place]) AS unchanged
FROM names LEFT JOIN pairs ON true
GROUP BY ALL
