SELECT object_id, min(label) AS label
FROM object_labels
WHERE object_id IS NOT NULL
GROUP BY object_id
HAVING count(DISTINCT label) = 1
