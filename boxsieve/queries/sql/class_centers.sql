-- uses: ranges
SELECT feature_id, label, n_values, center FROM ranges
