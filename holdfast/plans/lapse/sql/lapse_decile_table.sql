SELECT
    decile, edges[bin] AS lower_edge, coalesce(edges[bin + 1], edges[bin]) AS upper_edge,
    count(*) FILTER (target = 1) AS events, count(*) FILTER (target = 0) AS non_events,
    round_even(10000 * events / count(*), 0) / 100 AS event_rate
FROM cases_in_deciles
GROUP BY decile, lower_edge, upper_edge
