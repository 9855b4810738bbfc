SELECT coalesce(list(DISTINCT feature_id), []) AS members
FROM feature_subsets
WHERE subset_name = 'current'
