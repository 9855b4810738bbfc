-- uses: subset_counts, total
WITH omissions AS (
    SELECT subset_name, feature_id, n_positive, [f FOR f IN members IF f <> feature_id] AS rest
    FROM (SELECT *, unnest(members) AS feature_id FROM subset_counts)
), still_positive AS (
    SELECT subset_name, feature_id, object_id
    FROM exclusions, omissions
    WHERE NOT list_has_any(ruled_out_by, rest)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT subset_name, feature_id, n_positive - count(object_id) AS n_lost, n_lost / n AS significance
FROM omissions LEFT JOIN still_positive USING (subset_name, feature_id), total
GROUP BY subset_name, feature_id, n_positive, n
