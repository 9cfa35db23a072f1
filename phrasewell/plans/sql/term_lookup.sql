WITH @corpus,
@logged
SELECT term, doc_id AS file_name, tf FROM postings WHERE term IN (SELECT phrase FROM asked_phrases)
