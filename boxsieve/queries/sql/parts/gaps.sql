-- uses: cells, ranges
SELECT c.object_id, feature_id, r.label AS class, (value - center) * (value - center) AS gap
FROM cells c JOIN ranges r USING (feature_id)
