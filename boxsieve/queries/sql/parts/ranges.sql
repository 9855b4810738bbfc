-- uses: cells
SELECT feature_id, label, count(*) AS n_values, min(value) AS lo, max(value) AS hi,
       if(lo = hi, lo, favg(value)) AS center
FROM cells
GROUP BY feature_id, label
