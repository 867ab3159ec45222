-- Each query's last accepted line.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM landed_lines
),
judged AS (
    SELECT *, list_filter(
        ['query_start_time_ms', 'execution_end_time_ms', 'query_end_time_ms', 'user_id', 'rows_produced', 'metrics',
            'is_final', 'channel_used', 'duration', 'executed_as_user_id'],
        lambda field: json_type(doc, field) <> 'NULL' AND NOT CASE
            WHEN field IN ('metrics', 'channel_used') THEN json_type(doc, field) = 'OBJECT'
            WHEN field = 'is_final' THEN json_type(doc, field) = 'BOOLEAN'
            ELSE json_type(doc, field) LIKE '%BIGINT' AND try_cast(doc ->> field AS BIGINT) IS NOT NULL
        END
    )[1] AS bad_field
    FROM documents
),
winners AS (
    SELECT doc
    FROM judged
    WHERE bad_field IS NULL AND (doc ->> 'query_id') IS NOT NULL AND (doc ->> 'query_start_time_ms') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'query_id' ORDER BY line_id DESC) = 1
)
SELECT
    doc ->> 'query_id' AS query_id,
    doc ->> 'status' AS status,
    doc ->> 'query_text' AS query_text,
    make_timestamptz((doc ->> 'query_start_time_ms')::BIGINT * 1000) AS query_start_time,
    make_timestamptz((doc ->> 'execution_end_time_ms')::BIGINT * 1000) AS execution_end_time,
    make_timestamptz((doc ->> 'query_end_time_ms')::BIGINT * 1000) AS query_end_time,
    (doc ->> 'user_id')::BIGINT AS user_id,
    doc ->> 'user_name' AS user_name,
    doc ->> 'spark_ui_url' AS spark_ui_url,
    doc ->> 'warehouse_id' AS warehouse_id,
    doc ->> 'error_message' AS error_message,
    (doc ->> 'rows_produced')::BIGINT AS rows_produced,
    (doc ->> 'is_final')::BOOLEAN AS is_final,
    (doc ->> 'duration')::BIGINT AS duration,
    (doc ->> 'executed_as_user_id')::BIGINT AS executed_as_user_id,
    doc ->> 'executed_as_user_name' AS executed_as_user_name,
    doc ->> 'plans_state' AS plans_state,
    doc ->> 'statement_type' AS statement_type,
    doc ->> '$.metrics.read_bytes' AS read_bytes,
    doc ->> '$.channel_used.name' AS channel_name
FROM winners
