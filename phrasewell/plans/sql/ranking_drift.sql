WITH @changed_files,
sources AS (
    SELECT 'old' AS scope, file_name AS doc_id, file_text AS text FROM corpus_files WHERE @indexable
    UNION ALL
    SELECT 'new', file_name, file_text FROM changed_files WHERE @indexable
),
@tokenize,
@weigh,
@saved,
@substring_hits,
@rank
SELECT search_id, doc_id AS file_name, o.rank AS old_rank, o.score AS old_score,
    n.rank AS new_rank, n.score AS new_score,
    CASE WHEN coalesce(o.rank, 11) > 10 THEN 'entered'
        WHEN coalesce(n.rank, 11) > 10 THEN 'left' ELSE 'stayed' END AS movement
FROM (SELECT * FROM results WHERE scope = 'old') o
FULL JOIN (SELECT * FROM results WHERE scope = 'new') n USING (search_id, doc_id)
WHERE o.rank <= 10 OR n.rank <= 10
