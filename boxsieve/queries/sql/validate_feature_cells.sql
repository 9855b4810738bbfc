-- uses: objects
WITH checked AS (
    SELECT feature_id, c.object_id, value,
           CASE WHEN o.label IS NULL THEN 'unknown'
                WHEN c.label IS DISTINCT FROM o.label THEN 'wrong_label'
                WHEN NOT coalesce(isfinite(value), false) THEN 'bad_value' END AS fault
    FROM feature_cells c LEFT JOIN objects o ON c.object_id = o.object_id
    WHERE feature_id IS NOT NULL
), verdicts AS (
    SELECT feature_id,
           coalesce(fault, CASE WHEN min(value) OVER same < max(value) OVER same THEN 'conflicting'
                                WHEN row_number() OVER same > 1 THEN 'repeated'
                                ELSE 'value' END) AS verdict
    FROM checked
    WINDOW same AS (PARTITION BY feature_id, object_id, fault)
)
SELECT feature_id, count(*) AS n_rows,
       count(*) FILTER (verdict = 'unknown') AS n_unknown,
       count(*) FILTER (verdict = 'wrong_label') AS n_wrong_label,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'conflicting') AS n_conflicting,
       count(*) FILTER (verdict = 'repeated') AS n_repeated,
       count(*) FILTER (verdict = 'value') AS n_values,
       (SELECT count(*) FROM objects) - count(*) FILTER (verdict = 'value') AS n_missing
FROM verdicts
GROUP BY feature_id
