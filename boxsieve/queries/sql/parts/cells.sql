-- uses: objects
SELECT object_id, feature_id, min(value) AS value, label, min(arrived_at) AS first_arrived_at
FROM feature_cells JOIN objects USING (object_id, label)
WHERE feature_id IS NOT NULL AND isfinite(value)
GROUP BY object_id, feature_id, label
HAVING count(DISTINCT feature_cells.value) = 1
