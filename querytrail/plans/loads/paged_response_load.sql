-- Each query's last accepted record in the usable pages.
WITH usable AS (
    SELECT *
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM response_pages)
    WHERE http_status = 200 AND json_type(page) = 'OBJECT'
),
documents AS (
    SELECT fetched_at, page_id, unnest(page -> '$.res[*]') AS doc, generate_subscripts(page -> '$.res[*]', 1) AS place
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
),
winners AS (
    SELECT doc
    FROM judged
    WHERE bad_field IS NULL AND (doc ->> 'query_id') IS NOT NULL AND (doc ->> 'query_start_time_ms') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'query_id' ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
)
SELECT
    doc ->> 'query_id' AS query_id,
    doc ->> 'status' AS status,
    make_timestamptz((doc ->> 'query_start_time_ms')::BIGINT * 1000) AS query_start_time,
    make_timestamptz((doc ->> 'query_end_time_ms')::BIGINT * 1000) AS query_end_time,
    (doc ->> 'user_id')::BIGINT AS user_id,
    doc ->> 'warehouse_id' AS warehouse_id,
    (doc ->> 'duration')::BIGINT AS duration,
    doc ->> 'query_text' AS query_text,
    (doc ->> 'is_final')::BOOLEAN AS is_final,
    doc ->> '$.metrics.read_bytes' AS read_bytes
FROM winners
