-- The shown records of each six-hour slice; the last slice includes its end.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
slices AS (
    SELECT range AS slice_start, range + INTERVAL 6 HOUR AS slice_end, slice_end = max(slice_end) OVER () AS is_last
    FROM range(TIMESTAMPTZ '2025-03-21 00:00:00+00', TIMESTAMPTZ '2025-04-04 12:00:00+00', INTERVAL 6 HOUR)
)
SELECT slice_start, slice_end, count(query_id) AS records, (count(query_id) + 999) // 1000 AS pages,
    first(query_id ORDER BY query_start_time, query_id) AS first_query_id,
    last(query_id ORDER BY query_start_time, query_id) AS last_query_id
FROM slices
LEFT JOIN shown
    ON query_start_time >= slice_start AND (query_start_time < slice_end OR is_last AND query_start_time = slice_end)
GROUP BY slice_start, slice_end
