-- The cube over environment, statement type and status.
SELECT grouping(environment, statement_type, status)::INTEGER AS total_level, environment, statement_type, status,
    count(*) AS queries, count(DISTINCT user_id) AS users,
    coalesce(sum(duration) FILTER (duration >= 0), 0)::BIGINT AS total_duration
FROM query_history LEFT JOIN warehouses USING (warehouse_id)
GROUP BY CUBE (environment, statement_type, status)
HAVING count(*) > 0
