-- uses: exclusions
SELECT feature_id, object_id, label,
       count(*) FILTER (NOT list_contains(ruled_out_by, feature_id)) AS n_classes
FROM exclusions, (SELECT DISTINCT feature_id FROM cells)
GROUP BY ALL
