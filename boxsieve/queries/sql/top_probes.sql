-- uses: probe_fits
WITH scores AS (
    SELECT probe_id, count(*) FILTER (n_classes = 1) AS n_positive,
           n_positive / count(*) AS relevance
    FROM (SELECT probe_id, sample_no, count(*) FILTER (fits) AS n_classes
          FROM probe_fits GROUP BY ALL)
    GROUP BY probe_id
)
SELECT probe_id, probe_name, n_positive, relevance,
       (row_number() OVER (ORDER BY n_positive DESC, probe_id))::INTEGER AS place
FROM scores JOIN (SELECT DISTINCT probe_id, probe_name FROM assay_probes) USING (probe_id)
QUALIFY place <= 100
