archived_entries AS (
    SELECT segment_id, split_part(index_line, ' ', 1) AS term,
        unnest(string_split(index_line[strpos(index_line, ' ') + 1:], '; ')) AS entry
    FROM archive_lines
    WHERE regexp_full_match(index_line, '[\p{L}\p{N}_]+ @archived_entry(; @archived_entry)*')
),
claims AS (
    SELECT DISTINCT segment_id, term, split_part(entry, ': ', 1) AS label,
        unnest(string_split(split_part(entry, ': ', 2), ', '))::INT AS position
    FROM archived_entries
),
current_claims AS (
    SELECT * FROM claims QUALIFY segment_id = max(segment_id) OVER (PARTITION BY label)
)
