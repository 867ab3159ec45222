-- DuckDB has no CRC-32, so it is folded over the bits of the id's digits, lowest first, with the polynomial 0xEDB88320.
WITH bits AS (
    SELECT *, flatten(
        [[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]
    ) AS bits
    FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295::BIGINT) AS crc,
        coalesce(xor(crc, 4294967295) % 7 = 2, false) AS held_out,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM bits
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(words, ' end')) AS token FROM split
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
