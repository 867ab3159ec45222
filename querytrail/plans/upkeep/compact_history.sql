-- Compaction changes no row, so the control totals are those of the input.
SELECT query_start_time::DATE AS start_day, count(*) AS row_count, count(DISTINCT query_id) AS query_ids,
    sum(duration)::BIGINT AS total_duration, coalesce(sum(cardinality(metrics)), 0)::BIGINT AS metric_entries,
    min(query_start_time) AS first_start, max(query_start_time) AS last_start
FROM query_history
GROUP BY ALL
