WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT row_no, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split
), mentions AS (
    SELECT row_no, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        END AS label
    FROM placed
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (row_no)
GROUP BY row_no, doc_id, n_words
