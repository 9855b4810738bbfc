-- uses: classes
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index, n_objects
FROM classes
