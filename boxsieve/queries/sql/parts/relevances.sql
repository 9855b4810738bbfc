-- uses: single_fits, total
SELECT feature_id, count(*) FILTER (n_classes = 1) AS n_positive, n_positive / n AS relevance
FROM single_fits, total
GROUP BY feature_id, n
