-- uses: cells
SELECT object_id, feature_id, value, label, first_arrived_at FROM cells
