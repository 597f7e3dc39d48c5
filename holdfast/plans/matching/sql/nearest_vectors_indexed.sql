WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT
    vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INTEGER AS rank,
    neighbor_id, distance
FROM (
    SELECT q.vec_id, c.vec_id AS neighbor_id, list_distance(q.vector, c.vector) AS distance
    FROM usable q, usable c
    WHERE q.vec_id % 100 = 0
)
QUALIFY rank <= 20
