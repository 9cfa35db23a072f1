WITH @saved_results
SELECT search_id, doc_id AS file_name, score, rank FROM results
