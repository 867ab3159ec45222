-- The top-level fields of the lines, by JSON type.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM landed_lines
),
fields AS (
    SELECT landed_at, field.key AS field_name, field.type, field.value::VARCHAR AS value
    FROM documents, json_each(doc) AS field
    WHERE json_type(doc) = 'OBJECT'
)
SELECT field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
        WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
        ELSE 'fraction'
    END AS json_type,
    field_name IN (
        'query_id', 'status', 'query_text', 'query_start_time_ms', 'execution_end_time_ms', 'query_end_time_ms',
        'user_id', 'user_name', 'spark_ui_url', 'warehouse_id', 'error_message', 'rows_produced',
        'metrics', 'is_final', 'channel_used', 'duration', 'executed_as_user_id',
        'executed_as_user_name', 'plans_state', 'statement_type'
    ) AS in_schema,
    count(*) AS line_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM fields
GROUP BY ALL
