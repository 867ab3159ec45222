-- Cache use, pruning and spill of finished SELECTs per warehouse and week.
WITH selects AS (
    SELECT warehouse_id, date_trunc('week', query_start_time)::DATE AS week_start,
        metrics['result_from_cache'] = 'true' AS from_cache,
        list_transform(
            ['read_cache_bytes', 'read_bytes', 'pruned_files_count', 'read_files_count', 'spill_to_disk_bytes'],
            lambda name: CASE WHEN regexp_full_match(metrics[name], '[0-9]{1,15}') THEN metrics[name]::BIGINT END
        ) AS numbers
    FROM query_history
    WHERE query_start_time IS NOT NULL AND status = 'FINISHED' AND statement_type = 'SELECT'
),
named AS (
    SELECT *, numbers[1] AS cached, numbers[2] AS bytes, numbers[3] AS pruned, numbers[4] AS files, numbers[5] AS spill
    FROM selects
)
SELECT warehouse_id, week_start, count(*) AS queries, count(*) FILTER (from_cache) AS result_cache_hits,
    sum(cached) FILTER (bytes IS NOT NULL) / nullif(sum(bytes) FILTER (cached IS NOT NULL), 0) AS cache_share,
    sum(pruned) FILTER (files IS NOT NULL) / nullif(sum(pruned + files), 0) AS pruned_share,
    count(*) FILTER (spill > 0) AS spilled_queries, coalesce(sum(spill), 0)::BIGINT AS spill_bytes
FROM named
GROUP BY ALL
