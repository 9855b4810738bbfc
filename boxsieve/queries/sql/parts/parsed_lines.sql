WITH fielded AS (
    SELECT *, string_split(line, ',') AS fields,
           CASE WHEN file_name[1] IN ('_', '.') THEN 'skipped'
                WHEN folder = 'class' THEN 'class'
                WHEN regexp_full_match(folder, '[1-9][0-9]{0,17}') THEN 'feature'
                ELSE 'skipped' END AS kind,
           if(kind = 'class', 2, 3) AS width
    FROM folder_lines
)
SELECT folder, file_name, kind, fields[1] AS object_id, try_cast(folder AS BIGINT) AS feature_id,
       CASE WHEN regexp_full_match(fields[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(fields[2] AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(fields[width], '[+-]?\d+')
            THEN try_cast(fields[width] AS INTEGER) END AS label,
       CASE WHEN kind = 'skipped' THEN 'skipped'
            WHEN len(fields) < width THEN 'short'
            WHEN fields[1] = '' THEN 'no_id'
            WHEN kind = 'feature' AND NOT coalesce(isfinite(value), false) THEN 'bad_value'
            WHEN label IS NULL THEN 'bad_label'
            ELSE 'good' END AS verdict
FROM fielded
