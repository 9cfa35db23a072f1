WITH @corpus,
members AS (
    SELECT doc_id, collection_name, count(*) OVER (PARTITION BY collection_name) AS size
    FROM docs WHERE collection_name IS NOT NULL
),
means AS (
    SELECT collection_name, term, sum(unit_weight / size) AS mean_weight, count(*) AS n_documents
    FROM weights JOIN members USING (doc_id) GROUP BY ALL HAVING mean_weight > 0
)
SELECT collection_name,
    row_number() OVER (PARTITION BY collection_name ORDER BY round(mean_weight, 9) DESC, term)
        AS rank,
    term, mean_weight, n_documents
FROM means QUALIFY rank <= 10
