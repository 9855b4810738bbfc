SELECT subset_name, list(DISTINCT feature_id) AS members FROM feature_subsets GROUP BY subset_name
