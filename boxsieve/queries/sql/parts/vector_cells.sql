SELECT * FROM (
    SELECT vector_id AS object_id, generate_subscripts(features, 1) AS feature_id,
           unnest(features)::DOUBLE AS value, label
    FROM object_vectors
    WHERE label IS NOT NULL
)
WHERE isfinite(value)
