-- uses: relevances
SELECT feature_id, n_positive, relevance FROM relevances
