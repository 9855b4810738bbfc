-- uses: matrix_cells
SELECT object_id, feature_id, value, label FROM matrix_cells
