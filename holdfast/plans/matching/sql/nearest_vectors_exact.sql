WITH elements AS (
    SELECT vec_id, label, unnest(range(64)) AS position, unnest(embedding)::DOUBLE AS element
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), distances AS (
    SELECT
        means.label, vec_id,
        sqrt(sum(pow(mean - element, 2))) AS l2,
        1 - sum(mean * element) / nullif(sqrt(sum(mean * mean) * sum(element * element)), 0) AS cosine
    FROM (SELECT label, position, avg(element) AS mean FROM elements WHERE label IS NOT NULL GROUP BY ALL) means
    JOIN elements USING (position)
    GROUP BY ALL
)
SELECT
    label, metric, row_number() OVER (PARTITION BY label, metric ORDER BY round(distance, 12), vec_id)::INTEGER AS rank,
    vec_id, distance
FROM distances UNPIVOT (distance FOR metric IN (l2, cosine))
QUALIFY rank <= 20
