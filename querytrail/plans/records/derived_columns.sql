-- The five extra columns; run_ms uses the replaced duration.
WITH first_two AS (
    SELECT * REPLACE (CASE WHEN duration < 0 THEN 0 ELSE duration END AS duration),
        coalesce(
            CASE WHEN regexp_full_match(metrics['queue_time_ms'], '[0-9]{1,15}')
                THEN metrics['queue_time_ms']::BIGINT END, 0
        ) AS queue_ms
    FROM history_records
)
SELECT record_id, query_id, duration, queue_ms, duration - queue_ms AS run_ms,
    make_timestamptz(query_start_time_ms * 1000)::DATE AS start_day, executed_as_user_id <> user_id AS is_delegated
FROM first_two
