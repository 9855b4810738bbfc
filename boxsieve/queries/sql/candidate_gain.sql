-- uses: subset_counts, total
WITH rivals AS (
    SELECT subset_name, object_id, ruled_out_by,
           count(*) OVER (PARTITION BY subset_name, object_id) AS n_rivals
    FROM exclusions, subsets
    WHERE class <> label AND NOT list_has_any(ruled_out_by, members)
), gained AS (
    SELECT subset_name, feature_id, object_id
    FROM (SELECT *, unnest(ruled_out_by) AS feature_id FROM rivals)
    GROUP BY subset_name, feature_id, object_id, n_rivals
    HAVING count(*) = n_rivals
)
SELECT subset_name, feature_id, (n_positive + count(object_id)) / n AS dependency,
       count(object_id) AS n_gained, n_gained / n AS gain
FROM (SELECT * FROM subset_counts, total, (SELECT DISTINCT feature_id FROM cells))
LEFT JOIN gained USING (subset_name, feature_id)
WHERE NOT list_contains(members, feature_id)
GROUP BY subset_name, feature_id, n_positive, n
