last_changes AS (
    SELECT * FROM file_changes WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_files AS (
    SELECT file_name, file_text, NULL::BIGINT AS change_id
    FROM corpus_files ANTI JOIN last_changes USING (file_name)
    UNION ALL
    SELECT file_name, file_text, change_id FROM last_changes WHERE change_kind = 'put'
)
