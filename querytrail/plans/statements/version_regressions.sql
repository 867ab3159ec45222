-- The median execution time of each shape under versions 7.3 and 7.4.
WITH runs AS (
    SELECT warehouse_id, channel_used['version'] AS version,
        regexp_replace(regexp_replace(query_text, '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g') AS shape,
        CASE WHEN regexp_full_match(metrics['execution_time_ms'], '[0-9]{1,15}')
            THEN metrics['execution_time_ms']::BIGINT END
            AS ms
    FROM query_history
    WHERE status = 'FINISHED' AND query_text IS NOT NULL AND warehouse_id IS NOT NULL AND ms IS NOT NULL
        AND metrics['result_from_cache'] IS DISTINCT FROM 'true'
)
SELECT warehouse_id, shape,
    count(*) FILTER (version = '7.3') AS old_runs,
    count(*) FILTER (version = '7.4') AS new_runs,
    (list(ms ORDER BY ms) FILTER (version = '7.3'))[(old_runs + 1) // 2] AS old_ms,
    (list(ms ORDER BY ms) FILTER (version = '7.4'))[(new_runs + 1) // 2] AS new_ms,
    2 * new_ms > 3 * old_ms AS regressed
FROM runs
GROUP BY warehouse_id, shape
HAVING old_runs >= 3 AND new_runs >= 3
