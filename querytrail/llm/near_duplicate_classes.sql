WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), shingles AS (
    SELECT DISTINCT node,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT node, doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (node) GROUP BY ALL
), shared AS (
    SELECT a.node, b.node AS other, count(*) AS n_shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.node, other
    FROM shared JOIN sizes a ON a.node = shared.node JOIN sizes b ON b.node = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT node, doc_id AS reached_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (node)
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (node)
GROUP BY node, doc_id, n_shingles
