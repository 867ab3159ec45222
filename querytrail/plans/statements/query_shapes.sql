-- Cuts each text into literals, comments and the rest, then applies the remaining steps in turn.
WITH scanned AS (
    SELECT query_text, user_id, duration, coalesce(array_to_string(list_transform(
        regexp_extract_all(query_text, '(?s)''(?:[^'']|'''')*''|--[^\n]*|/\*.*?\*/|[^''/-]+|.'),
        lambda piece: CASE
            WHEN length(piece) > 1 AND piece[1] = '''' THEN '?'
            WHEN piece[1:2] IN ('--', '/*') THEN ''
            ELSE piece
        END
    ), ''), '') AS text
    FROM query_history
    WHERE query_text IS NOT NULL
),
masked AS (
    SELECT * REPLACE (regexp_replace(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(^|[^a-z0-9_])[0-9]+(\.[0-9]+)?', '\1?', 'g'
    ) AS text)
    FROM scanned
)
SELECT regexp_replace(trim(regexp_replace(text, '[\s\v]+', ' ', 'g'), ' '), '\?( ?, ?\?)+', '?', 'g') AS shape,
    count(*) AS queries, count(DISTINCT query_text) AS texts, count(DISTINCT user_id) AS users,
    coalesce(sum(duration) FILTER (duration >= 0), 0)::BIGINT AS total_duration
FROM masked
GROUP BY ALL
