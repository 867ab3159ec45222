-- The resume rule applied, for each date, to all rows that start before it.
WITH known AS (
    SELECT midnight,
        min(query_start_time) FILTER (
            status IN ('QUEUED', 'RUNNING') AND query_start_time >= midnight - INTERVAL 3 DAY
        ) AS open_start,
        max(query_start_time) AS latest_start
    FROM generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-04-10 00:00:00+00', INTERVAL 1 DAY)
        AS dates(midnight)
    LEFT JOIN query_history ON query_start_time < midnight
    GROUP BY midnight
)
SELECT midnight::DATE AS as_of, open_start, latest_start,
    coalesce(open_start, latest_start, midnight - INTERVAL 7 DAY) AS resume_at,
    CASE WHEN open_start IS NOT NULL THEN 'open' WHEN latest_start IS NOT NULL THEN 'latest' ELSE 'backfill' END
        AS resume_rule,
    resume_at::DATE AS bound_day
FROM known
