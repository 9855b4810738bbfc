-- uses: current_masks
SELECT object_id, label, mask, n_classes FROM current_masks WHERE n_classes > 1
