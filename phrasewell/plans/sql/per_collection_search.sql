WITH sources AS (
    SELECT collection_name AS scope, file_name AS doc_id, file_text AS text
    FROM corpus_files WHERE @indexable AND collection_name IS NOT NULL
),
@tokenize,
@weigh,
@saved,
@substring_hits,
@rank
SELECT search_id, scope AS collection_name, rank, doc_id AS file_name, score
FROM results WHERE rank <= 3
