-- uses: matrix_cells
WITH lines AS (
    SELECT 'class' AS folder, label, NULL AS value FROM decision_matrix WHERE label IS NOT NULL
    UNION ALL
    SELECT feature_id::VARCHAR, label, value FROM matrix_cells
)
SELECT folder, (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS class_code, label,
       count(*) AS n_lines, min(value) AS lo, max(value) AS hi
FROM lines
GROUP BY folder, label
