WITH @corpus
SELECT (SELECT count(*) FROM corpus_files) AS n_files,
    (SELECT count(*) FROM docs) AS n_documents,
    (SELECT count(*) FROM terms) AS n_terms,
    (SELECT count(*) FROM positions) AS n_tokens,
    (SELECT count(*) FROM postings) AS n_postings
