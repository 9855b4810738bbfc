SELECT * FROM (
    SELECT row_id AS object_id, unnest(range(1, 17)) AS feature_id,
           unnest([f1::DOUBLE, f2, f3, f4, f5, f6, f7, f8,
                   f9, f10, f11, f12, f13, f14, f15, f16]) AS value,
           label
    FROM decision_matrix
    WHERE label IS NOT NULL
)
WHERE isfinite(value)
