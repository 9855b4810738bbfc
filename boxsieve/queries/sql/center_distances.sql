-- uses: current_distances
SELECT object_id, center_label, dist2 FROM current_distances
