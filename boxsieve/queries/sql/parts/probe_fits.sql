-- For each probe with any value, sample and class: whether the sample fits, and its distance.
WITH readings AS (
    SELECT probe_id, sample_no, diagnosis,
           if(sample_no > 0 AND isfinite(readings[sample_no]), readings[sample_no]::DOUBLE, NULL)
               AS value
    FROM (SELECT DISTINCT probe_id, readings FROM assay_probes), assay_samples
    WHERE diagnosis IS NOT NULL
    QUALIFY count(value) OVER (PARTITION BY probe_id) > 0
), spans AS (
    SELECT probe_id, diagnosis AS class, min(value) AS lo, max(value) AS hi,
           if(lo = hi, lo, favg(value)) AS center
    FROM readings
    GROUP BY probe_id, diagnosis
)
SELECT probe_id, sample_no, diagnosis, class,
       value IS NULL OR coalesce(value BETWEEN lo AND hi, false) AS fits,
       coalesce((value - center) * (value - center), 0) AS dist2
FROM readings JOIN spans USING (probe_id)
