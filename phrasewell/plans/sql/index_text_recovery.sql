WITH @archives,
places AS (
    SELECT segment_id, label, position, min(term) AS winner, count(*) AS n FROM claims GROUP BY ALL
)
SELECT segment_id, label, max(position) AS last_position, max(position) - count(*) AS n_missing,
    count(*) FILTER (n > 1) AS n_conflicts,
    string_agg(winner, ' ' ORDER BY position) AS recovered_text
FROM places GROUP BY ALL
