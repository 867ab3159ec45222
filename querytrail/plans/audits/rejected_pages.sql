-- The unusable pages, and the records of the usable ones that fail the record schema.
WITH usable AS (
    SELECT *
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM response_pages)
    WHERE http_status = 200 AND json_type(page) = 'OBJECT'
),
documents AS (
    SELECT page_id, http_status, unnest(page -> '$.res[*]') AS doc,
        (generate_subscripts(page -> '$.res[*]', 1) - 1)::INTEGER AS position
    FROM usable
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
SELECT page_id, http_status, position,
    CASE
        WHEN coalesce(json_type(doc), 'NULL') = 'NULL' THEN 'blank'
        WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
        WHEN bad_field IS NOT NULL THEN 'bad_type'
        WHEN (doc ->> 'query_id') IS NULL THEN 'no_query_id'
        WHEN (doc ->> 'query_start_time_ms') IS NULL THEN 'no_start'
    END AS reason,
    bad_field
FROM judged
WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, http_status, NULL, if(http_status = 200, 'malformed_page', 'error_answer'), NULL
FROM response_pages ANTI JOIN usable USING (page_id)
