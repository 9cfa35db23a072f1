WITH @saved_results
SELECT search_id, doc_id AS file_name, term, qtf, 1 + log10(qtf) AS log_tf, idf, query_weight,
    query_length, query_unit, product, score
FROM results JOIN products USING (query_text, doc_id)
