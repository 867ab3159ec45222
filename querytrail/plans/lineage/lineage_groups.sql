-- Every table that each table reaches along links in either direction.
WITH RECURSIVE statements AS (
    SELECT *, regexp_extract_all(
        translate(replace(query_text, '`', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '\b(?:from|join|using|into|update|table)[\s\v]+(\w+\.\w+\.\w+)', 1
    ) AS names
    FROM query_history
    WHERE status = 'FINISHED' AND statement_type IN ('CREATE', 'INSERT', 'MERGE', 'REPLACE')
),
links AS (
    SELECT DISTINCT *
    FROM (SELECT unnest(names) AS source, names[1] AS target FROM statements)
    WHERE source <> target
),
both_ways AS (
    SELECT source, target FROM links UNION SELECT target, source FROM links
),
reach AS (
    SELECT DISTINCT source AS table_name, source AS other FROM both_ways
    UNION
    SELECT table_name, target FROM reach JOIN both_ways ON source = other
)
SELECT table_name, min(other) AS group_name, count(*) AS group_size
FROM reach
GROUP BY ALL
