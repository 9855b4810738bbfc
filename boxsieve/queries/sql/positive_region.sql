-- uses: current_masks
SELECT object_id, label FROM current_masks WHERE n_classes = 1
