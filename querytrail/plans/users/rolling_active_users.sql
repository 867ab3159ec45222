-- Counts the distinct users of each sliding span of days directly.
WITH active AS (
    SELECT DISTINCT user_id, query_start_time::DATE AS active_day,
        min(active_day) OVER (PARTITION BY user_id) AS first_day
    FROM query_history
    WHERE user_id IS NOT NULL AND query_start_time IS NOT NULL
)
SELECT start_day,
    count(DISTINCT user_id) FILTER (active_day = start_day) AS users_1d,
    count(DISTINCT user_id) FILTER (active_day > start_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = start_day) AS new_users
FROM (SELECT DISTINCT active_day AS start_day FROM active)
JOIN active ON active_day BETWEEN start_day - 27 AND start_day
GROUP BY start_day
