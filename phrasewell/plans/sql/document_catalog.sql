WITH @corpus,
named AS (
    SELECT file_name, if(@indexable, 'doc' || replace(file_name, '.txt', ''), NULL) AS label
    FROM corpus_files
)
SELECT file_name,
    CASE WHEN label IS NULL THEN 'ignored' WHEN tokens IS NULL THEN 'empty' ELSE 'indexed' END
        AS status,
    label, @doc_no AS doc_no,
    if(label IS NULL, NULL, coalesce(len(tokens), 0)) AS n_tokens, doc_order
FROM named
LEFT JOIN docs ON doc_id = file_name
LEFT JOIN (SELECT doc_id, doc_order FROM catalog) USING (doc_id)
