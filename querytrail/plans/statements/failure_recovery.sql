-- Searches the hour after each failure for the first successful run of its text.
WITH runs AS (
    SELECT query_id, user_id, query_text, query_start_time, status
    FROM query_history
    WHERE query_id IS NOT NULL AND user_id IS NOT NULL AND query_text IS NOT NULL AND query_start_time IS NOT NULL
)
SELECT query_id, user_id, query_start_time, recovery_query_id, recovered_at
FROM (SELECT * FROM runs WHERE status = 'FAILED') AS failure,
LATERAL (
    SELECT first(runs.query_id ORDER BY runs.query_start_time, runs.query_id) AS recovery_query_id,
        min(runs.query_start_time) AS recovered_at
    FROM runs
    WHERE runs.status = 'FINISHED' AND runs.user_id = failure.user_id AND runs.query_text = failure.query_text
        AND runs.query_start_time > failure.query_start_time
        AND runs.query_start_time <= failure.query_start_time + INTERVAL 60 MINUTE
)
