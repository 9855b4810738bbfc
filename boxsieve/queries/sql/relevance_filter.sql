-- uses: subset_counts, relevances
SELECT subset_name, feature_id, relevance, s.n_positive / n / len(members) AS threshold
FROM subset_counts s, relevances, total
WHERE relevance > threshold AND NOT list_contains(members, feature_id)
