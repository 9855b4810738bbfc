-- uses: objects
SELECT label, count(*) AS n_objects FROM objects GROUP BY label
