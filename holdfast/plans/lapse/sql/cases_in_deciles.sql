-- Each case with the number and name of its overall decile.
SELECT
    *,
    if(prior_prob IS NULL, NULL, greatest(len([edge FOR edge IN edges IF edge < prior_prob]), 1)) AS bin,
    coalesce('D' || bin, 'NoScore') AS decile
FROM (SELECT *, (SELECT edges FROM decile_edges d WHERE d.prod_grp IS NULL) AS edges FROM lapse_cases)
