-- uses: current_distances
SELECT object_id, label,
       CASE WHEN min(dist2) = 0
            THEN count(*) FILTER (dist2 = 0 AND center_label = label) / count(*) FILTER (dist2 = 0)
            ELSE sum(1 / dist2) FILTER (center_label = label) / sum(1 / dist2) END AS membership
FROM current_distances
GROUP BY object_id, label
