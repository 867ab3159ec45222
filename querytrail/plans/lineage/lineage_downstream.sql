-- A breadth-first search from every table, one link per step.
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
paths(source_table, downstream_table, hops) USING KEY (source_table, downstream_table) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT source_table, target, hops + 1
    FROM paths JOIN links ON source = downstream_table
    WHERE target <> source_table AND NOT EXISTS (
        SELECT 1
        FROM recurring.paths AS known
        WHERE known.source_table = paths.source_table AND known.downstream_table = target
    )
)
SELECT * FROM paths
