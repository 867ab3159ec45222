-- Failed rows by the class at the beginning of their message.
WITH failed AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(error_message, ''), '[\s\v]*') THEN 'NO_MESSAGE'
        ELSE coalesce(nullif(regexp_extract(error_message, '^[\s\v]*\[([A-Z0-9_]+)\]', 1), ''), 'UNCLASSIFIED')
    END AS error_class
    FROM query_history
    WHERE status = 'FAILED'
)
SELECT error_class, statement_type, count(*) AS failures, count(DISTINCT user_id) AS users,
    min(query_start_time) AS first_start, max(query_start_time) AS last_start,
    count(*) / (SELECT count(*) FROM failed) AS failure_share
FROM failed
GROUP BY error_class, statement_type
