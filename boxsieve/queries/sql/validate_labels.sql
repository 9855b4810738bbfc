WITH listed AS (
    SELECT object_id, count(*) AS n, list_distinct(list(label)) AS labels
    FROM object_labels WHERE object_id IS NOT NULL GROUP BY object_id
), claimed AS (
    SELECT object_id, count(*) AS n, list_distinct(list(label)) AS labels
    FROM feature_cells WHERE object_id IS NOT NULL GROUP BY object_id
)
SELECT object_id,
       CASE WHEN listed.n IS NULL THEN 'unlisted'
            WHEN len(listed.labels) = 0 THEN 'unlabelled'
            WHEN len(listed.labels) > 1 THEN 'conflict'
            WHEN claimed.n IS NULL THEN 'no_cells'
            WHEN NOT list_has_all(listed.labels, claimed.labels) THEN 'cell_mismatch'
       END AS problem,
       coalesce(listed.n, 0) AS n_label_rows, coalesce(claimed.n, 0) AS n_cell_rows
FROM listed FULL JOIN claimed USING (object_id)
WHERE problem IS NOT NULL
