WITH @changed_corpus
SELECT term, doc_id AS file_name, positions, idf, unit_weight FROM weights
