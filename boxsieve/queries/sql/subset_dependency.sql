-- uses: subset_counts, total
SELECT subset_name, n_positive, n_positive / n AS dependency FROM subset_counts, total
