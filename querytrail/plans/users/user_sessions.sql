-- Numbers each user's sessions by the gaps of more than 30 minutes so far.
WITH marked AS (
    SELECT *, query_start_time
        > lag(query_start_time) OVER (PARTITION BY user_id ORDER BY query_start_time) + INTERVAL 30 MINUTE AS after_gap
    FROM query_history
    WHERE user_id IS NOT NULL AND query_start_time IS NOT NULL
)
SELECT user_id, min(query_start_time) AS first_start, max(query_start_time) AS last_start, count(*) AS queries,
    count(*) FILTER (status = 'FAILED') AS failed, count(DISTINCT warehouse_id) AS warehouse_count,
    coalesce(sum(duration) FILTER (duration >= 0), 0)::BIGINT AS total_duration
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY query_start_time) AS gaps FROM marked)
GROUP BY user_id, gaps
