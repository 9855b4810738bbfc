-- uses: exclusions
SELECT object_id, feature_id,
       string_agg(if(list_contains(ruled_out_by, feature_id), '0', '1'), '' ORDER BY class) AS mask,
       count(*) FILTER (NOT list_contains(ruled_out_by, feature_id)) AS n_classes
FROM cells JOIN exclusions USING (object_id)
GROUP BY object_id, feature_id
