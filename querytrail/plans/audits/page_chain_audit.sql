-- Walks each chain one page at a time, remembering the pages it has visited.
WITH RECURSIVE usable AS (
    SELECT *
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM response_pages)
    WHERE http_status = 200 AND json_type(page) = 'OBJECT'
),
pages AS (
    SELECT page_id, page_token, page ->> 'next_page_token' AS next_token,
        coalesce(json_array_length(page, '$.res'), 0)::BIGINT AS records,
        (SELECT min(page_id) FROM usable AS other
            WHERE other.page_token = (usable.page ->> 'next_page_token')) AS successor
    FROM usable
),
walks AS (
    SELECT [page_id] AS visited, records, next_token, successor
    FROM pages
    WHERE page_token IS NULL
    UNION ALL
    SELECT list_append(visited, page_id), walks.records + pages.records, pages.next_token, pages.successor
    FROM walks JOIN pages ON page_id = walks.successor
    WHERE NOT list_contains(visited, page_id)
)
SELECT visited[1] AS first_page_id, visited[-1] AS last_page_id, len(visited) AS pages, records,
    CASE WHEN next_token IS NULL THEN 'complete' WHEN successor IS NULL THEN 'broken' ELSE 'loop' END AS outcome
FROM walks
WHERE successor IS NULL OR list_contains(visited, successor)
