-- uses: sparse_entries
WITH dense AS (
    SELECT line_id, feature_id, label, coalesce(value, 0) AS value
    FROM (SELECT line_id, label, feature_id
          FROM sparse_objects, (SELECT DISTINCT feature_id FROM sparse_entries))
    LEFT JOIN sparse_entries USING (line_id, label, feature_id)
), spans AS (
    SELECT feature_id, min(value) AS lo, max(value) AS hi FROM dense GROUP BY feature_id, label
), located AS (
    SELECT feature_id, line_id, value, count(*) AS n_classes
    FROM dense JOIN spans USING (feature_id)
    WHERE value BETWEEN lo AND hi
    GROUP BY ALL
)
SELECT feature_id, count(*) FILTER (value <> 0) AS n_nonzero,
       count(*) FILTER (n_classes = 1) AS n_positive, n_positive / count(*) AS relevance
FROM located
GROUP BY feature_id
