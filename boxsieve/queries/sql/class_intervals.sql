-- uses: ranges
SELECT feature_id, label, lo, hi FROM ranges
