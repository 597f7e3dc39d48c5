SELECT dimension, segment, count(*) AS cases, avg(if(target = 1, net, 0) / base_face_amt) AS mean_lapsed_per_cover
FROM cases_by_dimension
WHERE net IS NOT NULL AND base_face_amt <> 0
GROUP BY dimension, segment
