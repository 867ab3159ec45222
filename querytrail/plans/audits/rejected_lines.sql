-- The lines that fail the record schema, each with the first reason that applies.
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
)
SELECT line_id, file_name,
    CASE
        WHEN regexp_full_match(coalesce(line_text, ''), '[\s\v]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN bad_field IS NOT NULL THEN 'bad_type'
        WHEN (doc ->> 'query_id') IS NULL THEN 'no_query_id'
        WHEN (doc ->> 'query_start_time_ms') IS NULL THEN 'no_start'
    END AS reason,
    bad_field
FROM judged
WHERE reason IS NOT NULL
