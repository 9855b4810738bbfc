-- uses: vector_cells
WITH spans AS (
    SELECT feature_id, class, lo, hi
    FROM (SELECT DISTINCT feature_id FROM vector_cells)
    CROSS JOIN (SELECT DISTINCT label AS class FROM object_vectors WHERE label IS NOT NULL)
    LEFT JOIN (SELECT feature_id, label AS class, min(value) AS lo, max(value) AS hi
               FROM vector_cells GROUP BY ALL) USING (feature_id, class)
), shape AS (
    SELECT count(label) AS n, count(DISTINCT label) AS n_classes FROM object_vectors
), first_exclusions AS (
    SELECT object_id, class, min(feature_id) AS feature_id
    FROM vector_cells JOIN spans USING (feature_id)
    WHERE lo IS NULL OR value NOT BETWEEN lo AND hi
    GROUP BY object_id, class
), settled AS (
    SELECT max(feature_id) AS positive_from
    FROM first_exclusions, shape
    GROUP BY object_id, n_classes
    HAVING count(*) = n_classes - 1
), curve AS (
    SELECT feature_id, n,
           if(n_classes = 1, n, (SELECT count(*) FROM settled WHERE positive_from <= feature_id))
               AS n_positive
    FROM (SELECT DISTINCT feature_id FROM vector_cells), shape
)
SELECT feature_id, n_positive,
       n_positive - lag(n_positive, 1, 0) OVER (ORDER BY feature_id) AS n_new,
       n_positive / n AS dependency
FROM curve
