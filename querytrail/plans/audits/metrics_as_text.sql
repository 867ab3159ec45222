-- The entries of the two maps of every line that is a JSON object.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM landed_lines
),
maps AS (
    SELECT line_id, unnest(['metrics', 'channel_used']) AS map_name, doc
    FROM documents
),
entries AS (
    SELECT line_id, map_name, unnest(map_entries((doc -> map_name)::MAP(VARCHAR, JSON))) AS entry
    FROM maps
    WHERE json_type(doc, map_name) = 'OBJECT'
)
SELECT line_id, map_name, entry.key AS entry_key, entry.value ->> '$' AS entry_value
FROM entries
