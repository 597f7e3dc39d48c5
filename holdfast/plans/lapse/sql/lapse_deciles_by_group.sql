SELECT
    prod_grp, coalesce('D' || bin, 'NoScore') AS decile, edges[bin] AS lower_edge,
    if(bin + 1 >= len(edges), greatest(edges[-1], 1), edges[bin + 1]) AS upper_edge,
    count(*) FILTER (target = 1) AS events, count(*) FILTER (target = 0) AS non_events,
    round_even(10000 * events / count(*), 0) / 100 AS event_rate
FROM (
    SELECT *, if(prior_prob IS NULL, NULL, greatest(len([edge FOR edge IN edges IF edge < prior_prob]), 1)) AS bin
    FROM lapse_cases LEFT JOIN decile_edges USING (prod_grp)
    WHERE prod_grp IS NOT NULL
)
GROUP BY prod_grp, decile, lower_edge, upper_edge
