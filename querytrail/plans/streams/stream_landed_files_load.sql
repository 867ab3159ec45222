-- Each file's accepted and rejected lines, and those that are their query's last.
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
marked AS (
    SELECT *,
        bad_field IS NULL AND (doc ->> 'query_id') IS NOT NULL AND (doc ->> 'query_start_time_ms') IS NOT NULL AS ok,
        line_id = max(line_id) OVER (PARTITION BY ok, doc ->> 'query_id') AS is_last
    FROM judged
)
SELECT file_name, max(landed_at) AS landed_at, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (ok AND is_last) AS current_rows
FROM marked
GROUP BY ALL
