WITH @corpus
SELECT dense_rank() OVER (ORDER BY term) AS line_no,
    row_number() OVER (PARTITION BY term ORDER BY doc_id) AS entry_no,
    term, doc_id || ': ' || array_to_string([p - 1 FOR p IN positions], ', ') AS entry
FROM postings
