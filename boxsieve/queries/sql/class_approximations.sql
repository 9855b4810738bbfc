-- uses: subset_fits
SELECT subset_name, class AS label, n_objects, count(*) FILTER (n_classes = 1) AS n_certain,
       count(*) AS n_possible, n_certain / n_possible AS certainty
FROM subset_fits
JOIN subsets USING (subset_name)
JOIN exclusions USING (object_id)
JOIN classes ON classes.label = class
WHERE NOT list_has_any(ruled_out_by, members)
GROUP BY subset_name, class, n_objects
