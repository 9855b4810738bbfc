-- uses: current_masks
SELECT object_id, mask FROM current_masks
