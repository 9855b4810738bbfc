-- uses: exclusions
WITH held AS (
    SELECT feature_id FROM feature_subsets WHERE subset_name = 'current'
    UNION
    SELECT candidate_id FROM swap_trials WHERE subset_name = 'current'
), listed AS (
    SELECT object_id, string_agg(feature_id::VARCHAR, ',' ORDER BY feature_id) AS ids
    FROM cells JOIN held USING (feature_id)
    GROUP BY object_id
)
SELECT object_id, label, coalesce(ids, '') AS feature_ids,
       string_agg(if(list_has_any(ruled_out_by, members), '0', '1'), '' ORDER BY class) AS mask
FROM exclusions LEFT JOIN listed USING (object_id), (SELECT list(feature_id) AS members FROM held)
GROUP BY object_id, label, ids
