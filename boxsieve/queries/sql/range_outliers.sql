-- uses: matrix_cells
WITH ends AS (
    SELECT feature_id, label, side, value AS edge, count(*) AS n_at_edge, min(object_id) AS row_id,
           lead(value) OVER inwards AS next_value
    FROM matrix_cells, (VALUES ('low', 1), ('high', -1)) sides (side, direction)
    GROUP BY feature_id, label, side, direction, value
    WINDOW inwards AS (PARTITION BY feature_id, label, side ORDER BY direction * value)
    QUALIFY row_number() OVER inwards = 1
)
SELECT e.*, count(c.value) AS n_freed
FROM ends e
LEFT JOIN matrix_cells c
       ON c.feature_id = e.feature_id AND c.label <> e.label AND c.value <> next_value
      AND c.value BETWEEN least(edge, next_value) AND greatest(edge, next_value)
GROUP BY ALL
