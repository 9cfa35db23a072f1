@changed_files,
sources AS (
    SELECT '' AS scope, file_name AS doc_id, file_text AS text, change_id
    FROM changed_files WHERE @indexable
),
@tokenize,
@weigh
