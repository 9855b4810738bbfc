-- uses: relevances, gaps
WITH distances AS (
    SELECT feature_id, object_id, label, class, coalesce(gap, 0) AS dist2
    FROM (SELECT * FROM single_fits, (SELECT label AS class FROM classes) WHERE n_classes > 1)
    LEFT JOIN gaps USING (feature_id, object_id, class)
), memberships AS (
    SELECT feature_id,
           CASE WHEN min(dist2) = 0
                THEN count(*) FILTER (dist2 = 0 AND class = label) / count(*) FILTER (dist2 = 0)
                ELSE sum(1 / dist2) FILTER (class = label) / sum(1 / dist2) END AS membership
    FROM distances
    GROUP BY feature_id, object_id
), scores AS MATERIALIZED (
    SELECT feature_id, relevance, coalesce(fsum(membership), 0) / n AS information,
           relevance + information AS score
    FROM relevances LEFT JOIN memberships USING (feature_id), total
    GROUP BY feature_id, relevance, n
)
SELECT *,
       (SELECT 1 + count(*) FROM scores other WHERE other.score - own.score > 1e-12) AS score_rank
FROM scores own
