WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.x * v.x)::BIGINT AS score
    FROM components q JOIN components v USING (dimension)
    WHERE q.vec_id % 100 = 0 AND v.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
