-- The sorted gaps between the starts of each user's shape, and how many lie near their median.
WITH starts AS (
    SELECT DISTINCT user_id, epoch(date_trunc('second', query_start_time))::BIGINT AS start,
        regexp_replace(regexp_replace(query_text, '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g') AS shape
    FROM query_history
    WHERE user_id IS NOT NULL AND query_text IS NOT NULL AND query_start_time IS NOT NULL
),
statements AS (
    SELECT user_id, shape, count(*) AS runs, list(gap ORDER BY gap NULLS LAST) AS gaps
    FROM (SELECT *, start - lag(start) OVER (PARTITION BY user_id, shape ORDER BY start) AS gap FROM starts)
    GROUP BY ALL
)
SELECT user_id, shape, runs, period_s,
    len(list_filter(gaps, lambda gap: 20 * abs(gap - period_s) <= period_s)) AS regular_gaps
FROM (SELECT *, gaps[runs // 2] AS period_s FROM statements)
WHERE runs >= 10 AND period_s >= 600 AND 4 * regular_gaps >= 3 * (runs - 1)
