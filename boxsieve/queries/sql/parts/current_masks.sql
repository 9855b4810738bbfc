-- uses: exclusions, current_set
SELECT object_id, label,
       string_agg(if(list_has_any(ruled_out_by, members), '0', '1'), '' ORDER BY class) AS mask,
       count(*) FILTER (NOT list_has_any(ruled_out_by, members)) AS n_classes
FROM exclusions, current_set
GROUP BY object_id, label
