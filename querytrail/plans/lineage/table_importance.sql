-- Twenty iterations in which each table passes its score to the tables that feed it.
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
tables AS (
    SELECT table_name, (SELECT count(*) FROM links WHERE target = table_name) AS feeders, count(*) OVER () AS n
    FROM (SELECT source AS table_name FROM links UNION SELECT target FROM links)
),
scores AS (
    SELECT 0 AS iteration, table_name, feeders, n, 1 / n AS score FROM tables
    UNION ALL
    SELECT iteration + 1, table_name, feeders, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(feeders = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT source, sum(score / feeders) AS received FROM scores JOIN links ON target = table_name GROUP BY source
    ) ON source = table_name
    WHERE iteration < 20
)
SELECT table_name, score FROM scores WHERE iteration = 20
