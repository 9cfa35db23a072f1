WITH @corpus
SELECT doc_id AS file_name, position, term FROM positions
