WITH @corpus,
heaviest AS (
    SELECT term FROM weights GROUP BY term ORDER BY round(sum(weight), 6) DESC, term LIMIT 20
),
cells AS (SELECT doc_id, unnest((SELECT list(term) FROM heaviest)) AS term FROM docs)
SELECT term, doc_id AS file_name, coalesce(tf, 0) AS tf, coalesce(weight, 0) AS weight,
    coalesce(unit_weight, 0) AS unit_weight
FROM cells LEFT JOIN weights USING (doc_id, term)
