-- uses: subset_fits
SELECT subset_name, members, count(*) FILTER (n_classes = 1) AS n_positive
FROM subsets LEFT JOIN subset_fits USING (subset_name)
GROUP BY ALL
