-- The first name of a writing statement is a write; every other name is a read.
WITH statements AS (
    SELECT *, regexp_extract_all(
        translate(replace(query_text, '`', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '\b(?:from|join|using|into|update|table)[\s\v]+(\w+\.\w+\.\w+)', 1
    ) AS names
    FROM query_history
    WHERE status = 'FINISHED'
),
flagged AS (
    SELECT *, statement_type
        IN ('COPY', 'CREATE', 'DELETE', 'INSERT', 'MERGE', 'REPLACE', 'TRUNCATE', 'UPDATE') AS writes
    FROM statements
),
uses AS (
    SELECT names[1] AS table_name, true AS written, user_id, query_start_time
    FROM flagged
    WHERE writes AND len(names) > 0
    UNION ALL
    SELECT unnest(list_distinct(if(writes, names[2:], names))), false, user_id, query_start_time
    FROM flagged
)
SELECT table_name, count(*) FILTER (NOT written) AS read_queries, count(*) FILTER (written) AS write_queries,
    count(DISTINCT user_id) FILTER (NOT written) AS readers,
    max(query_start_time) FILTER (NOT written) AS last_read, max(query_start_time) FILTER (written) AS last_write
FROM uses
GROUP BY ALL
