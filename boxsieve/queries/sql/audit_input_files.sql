-- uses: parsed_lines
SELECT folder, file_name, kind, count(*) AS n_lines,
       count(*) FILTER (verdict = 'short') AS n_short,
       count(*) FILTER (verdict = 'no_id') AS n_no_id,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'bad_label') AS n_bad_label,
       count(*) FILTER (verdict = 'good') AS n_good
FROM parsed_lines
GROUP BY folder, file_name, kind
