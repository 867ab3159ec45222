-- Running sums over each warehouse's users, heaviest first.
WITH per_user AS (
    SELECT warehouse_id, user_id, sum(
        CASE WHEN regexp_full_match(metrics['task_total_time_ms'], '[0-9]{1,15}')
        THEN metrics['task_total_time_ms']::BIGINT END
    )::BIGINT AS task_ms
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY warehouse_id, user_id
    HAVING task_ms > 0
),
ranked AS (
    SELECT *, row_number() OVER heaviest_first AS place, sum(task_ms) OVER heaviest_first AS running,
        sum(task_ms) OVER (PARTITION BY warehouse_id) AS total
    FROM per_user
    WINDOW heaviest_first AS (PARTITION BY warehouse_id ORDER BY task_ms DESC, user_id)
)
SELECT warehouse_id, user_id, place::INTEGER AS place, user_name, team, task_ms, running / total AS running_share
FROM ranked LEFT JOIN workspace_users USING (user_id)
WHERE 5 * (running - task_ms) < 4 * total
