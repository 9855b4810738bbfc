-- uses: probe_fits
SELECT probe_id, min(probe_id) OVER same AS group_id, count(*) OVER same AS group_size
FROM (SELECT probe_id, list(fits ORDER BY sample_no, class) AS masks FROM probe_fits GROUP BY ALL)
WINDOW same AS (PARTITION BY masks)
QUALIFY group_size > 1
