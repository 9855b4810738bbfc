-- uses: cells, classes
SELECT (SELECT count(*) FROM objects) AS n_objects, count(DISTINCT feature_id) AS n_features,
       (SELECT count(*) FROM classes) AS n_classes, count(*) AS n_values
FROM cells
