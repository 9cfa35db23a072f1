WITH @corpus
SELECT term, doc_id AS file_name, tf, idf, weight, doc_length, unit_weight FROM weights
