-- uses: subset_fits, gaps, total
WITH sums AS (
    SELECT subset_name, object_id, class, sum(gap) AS gap
    FROM gaps JOIN (SELECT DISTINCT * FROM feature_subsets) USING (feature_id)
    GROUP BY ALL
), distances AS (
    SELECT subset_name, object_id, label, class, coalesce(gap, 0) AS dist2
    FROM (SELECT * FROM subset_fits, (SELECT label AS class FROM classes) WHERE n_classes > 1)
    LEFT JOIN sums USING (subset_name, object_id, class)
), memberships AS (
    SELECT subset_name, object_id,
           CASE WHEN min(dist2) = 0
                THEN count(*) FILTER (dist2 = 0 AND class = label) / count(*) FILTER (dist2 = 0)
                ELSE sum(1 / dist2) FILTER (class = label) / sum(1 / dist2) END AS membership
    FROM distances
    GROUP BY subset_name, object_id
)
SELECT subset_name, count(object_id) AS n_boundary, coalesce(sum(membership), 0) / n AS information
FROM subsets LEFT JOIN memberships USING (subset_name), total
GROUP BY subset_name, n
