WITH @corpus,
asked AS (SELECT * FROM saved_searches),
@free_text
SELECT search_id, rank, doc_id AS file_name, score
FROM asked JOIN free_ranked USING (query_text) WHERE rank <= 10
