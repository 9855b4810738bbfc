-- uses: gaps, classes, current_set
SELECT o.object_id, o.label, k.label AS center_label, coalesce(sum(gap), 0) AS dist2
FROM objects o
CROSS JOIN classes k
LEFT JOIN (SELECT * FROM gaps, current_set WHERE list_contains(members, feature_id)) g
       ON g.object_id = o.object_id AND g.class = k.label
GROUP BY ALL
