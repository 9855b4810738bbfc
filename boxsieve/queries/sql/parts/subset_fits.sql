-- uses: exclusions, subsets
SELECT subset_name, object_id, label,
       count(*) FILTER (NOT list_has_any(ruled_out_by, members)) AS n_classes
FROM exclusions, subsets
GROUP BY ALL
