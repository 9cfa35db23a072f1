WITH @corpus
SELECT doc_id AS file_name,
    row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) AS rank,
    term, tf, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 5
