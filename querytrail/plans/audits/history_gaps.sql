-- Runs of hours in which more than half of the latest records have no stored row.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
hours AS (
    SELECT date_trunc('hour', query_start_time) AS hour_start, count(*) AS shown_queries,
        count(*) FILTER (query_id NOT IN (SELECT query_id FROM query_history WHERE query_id IS NOT NULL)) AS not_stored
    FROM shown
    WHERE query_start_time >= TIMESTAMPTZ '2025-03-21 00:00:00+00'
        AND query_start_time < TIMESTAMPTZ '2025-04-02 12:00:00+00'
    GROUP BY hour_start
),
lacking AS (
    SELECT *, (
        SELECT max(hour_start) FROM hours AS sound
        WHERE sound.hour_start < hours.hour_start AND 2 * sound.not_stored <= sound.shown_queries
    ) AS last_sound_hour
    FROM hours
    WHERE 2 * not_stored > shown_queries
)
SELECT min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    sum(shown_queries)::BIGINT AS queries, sum(not_stored)::BIGINT AS missing
FROM lacking
GROUP BY last_sound_hour
