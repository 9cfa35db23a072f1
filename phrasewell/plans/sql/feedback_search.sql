WITH @saved_results,
expanded_once AS (
    WITH previous AS (
        SELECT * FROM ranked
        WHERE query_text IN (SELECT query_text FROM query_weights WHERE query_length > 0)
    ),
    @expand_once
),
expanded_twice AS (
    WITH previous AS (SELECT * FROM expanded_once),
    @expand_once
)
SELECT search_id, rank, doc_id AS file_name, score
FROM asked JOIN expanded_twice USING (query_text) WHERE rank <= 10
