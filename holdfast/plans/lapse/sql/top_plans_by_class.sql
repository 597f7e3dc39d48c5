SELECT
    scope,
    row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, pln_id)::INTEGER AS rank,
    pln_id,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM (SELECT pln_id, unnest(['all', if(target = 1, 'lapsing', 'staying')]) AS scope FROM lapse_cases)
WHERE pln_id IS NOT NULL
GROUP BY scope, pln_id
QUALIFY rank <= 10
