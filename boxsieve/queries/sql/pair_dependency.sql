-- uses: exclusions, total
WITH singles AS MATERIALIZED (
    SELECT feature_id, object_id,
           string_agg(if(list_contains(ruled_out_by, feature_id), '0', '1'), '' ORDER BY class)::BIT
               AS mask
    FROM exclusions, (SELECT DISTINCT feature_id FROM cells)
    GROUP BY feature_id, object_id
)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b,
       count(*) FILTER (bit_count(a.mask & b.mask) = 1) AS n_positive,
       count(*) FILTER (bit_count(a.mask & b.mask) = 1
                        AND bit_count(a.mask) > 1 AND bit_count(b.mask) > 1) AS n_joint_only,
       n_positive / n AS dependency
FROM singles a JOIN singles b ON a.object_id = b.object_id AND a.feature_id < b.feature_id, total
GROUP BY feature_a, feature_b, n
