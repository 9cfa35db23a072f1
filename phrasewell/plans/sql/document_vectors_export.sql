WITH @corpus,
numbered AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM terms)
SELECT doc_id AS file_name, (SELECT count(*) FROM terms) AS dimension,
    coalesce(list(term_id ORDER BY term_id) FILTER (weight > 0), []) AS term_ids,
    coalesce(list(unit_weight ORDER BY term_id) FILTER (weight > 0), []) AS unit_weights
FROM weights JOIN numbered USING (term) GROUP BY doc_id
