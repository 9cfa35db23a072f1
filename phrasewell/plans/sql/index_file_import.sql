WITH @archives
SELECT segment_id, term, label, list(position ORDER BY position) AS positions, count(*) AS tf
FROM claims GROUP BY ALL
