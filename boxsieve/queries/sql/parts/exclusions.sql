-- uses: cells, classes, ranges
-- For each object and class, the features on which the object's value is outside the class's range.
WITH outside AS (
    SELECT c.object_id, k.label AS class, list(c.feature_id) AS ruled_out_by
    FROM cells c
    CROSS JOIN classes k
    LEFT JOIN ranges r ON r.feature_id = c.feature_id AND r.label = k.label
    WHERE r.lo IS NULL OR c.value NOT BETWEEN r.lo AND r.hi
    GROUP BY ALL
)
SELECT o.object_id, o.label, k.label AS class, coalesce(ruled_out_by, []) AS ruled_out_by
FROM objects o
CROSS JOIN classes k
LEFT JOIN outside x ON x.object_id = o.object_id AND x.class = k.label
