-- uses: sparse_entries
SELECT line_id, feature_id, value, label FROM sparse_entries
