WITH @saved_results
SELECT search_id, rank, doc_id AS file_name, score,
    count(*) OVER (PARTITION BY search_id) AS n_matches
FROM results QUALIFY rank <= 10
