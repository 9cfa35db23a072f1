WITH @archives
SELECT term, label, segment_id, list(position ORDER BY position) AS positions,
    count(*) OVER (PARTITION BY term) AS df
FROM current_claims GROUP BY term, label, segment_id
