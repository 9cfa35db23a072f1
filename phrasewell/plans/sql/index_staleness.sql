WITH history AS (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY file_name ORDER BY changed_at, change_id) AS ended_at,
        min(changed_at) OVER (PARTITION BY file_name) AS first_changed_at
    FROM (SELECT DISTINCT * FROM file_changes WHERE change_kind IN ('put', 'delete'))
),
versions AS (
    SELECT 'indexed' AS scope, file_name, file_text,
        NULL AS changed_at, first_changed_at AS ended_at
    FROM corpus_files
    LEFT JOIN (SELECT DISTINCT file_name, first_changed_at FROM history) USING (file_name)
    UNION ALL
    SELECT change_id::VARCHAR, file_name, file_text, changed_at, ended_at
    FROM history WHERE change_kind = 'put'
),
sources AS (
    SELECT scope, file_name AS doc_id, file_text AS text, changed_at, ended_at
    FROM versions WHERE @indexable
),
@tokenize,
@logged,
@substring_hits,
@match,
timed AS (SELECT * FROM asked SEMI JOIN searches USING (query_text) WHERE asked_at IS NOT NULL),
files AS (
    SELECT query_id, doc_id, bool_or(scope = 'indexed') AS indexed,
        bool_or((changed_at <= asked_at AND ended_at > asked_at) IS NOT false) AS live
    FROM timed JOIN matches USING (query_text) JOIN sources USING (scope, doc_id) GROUP BY ALL
)
SELECT query_id, count(*) FILTER (indexed) AS n_indexed, count(*) FILTER (live) AS n_live,
    count(*) FILTER (live AND NOT indexed) AS n_missed,
    count(*) FILTER (indexed AND NOT live) AS n_stale
FROM timed LEFT JOIN files USING (query_id) GROUP BY ALL
