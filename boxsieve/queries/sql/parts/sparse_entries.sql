-- uses: sparse_objects
SELECT line_id, unnest(indices)::BIGINT AS feature_id, unnest(numbers) AS value, label
FROM sparse_objects
