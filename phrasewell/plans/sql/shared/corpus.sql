sources AS (
    SELECT '' AS scope, file_name AS doc_id, file_text AS text, collection_name, modified_at
    FROM corpus_files WHERE @indexable
),
@tokenize,
@weigh
