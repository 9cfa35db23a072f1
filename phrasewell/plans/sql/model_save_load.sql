WITH @corpus
SELECT term, doc_id AS file_name, positions, df, idf, doc_length FROM weights
