paged AS (SELECT *, (doc_order + 9) // 10 AS page_no FROM catalog),
page_terms AS (SELECT DISTINCT page_no, term FROM postings JOIN paged USING (doc_id)),
pages AS (
    SELECT page_no, 1::BIGINT AS line_no,
        rpad('Term', 15, ' ') || string_agg(
            label || repeat(' ', (SELECT width FROM layout) - length(label)), '' ORDER BY doc_order
        ) AS line
    FROM paged GROUP BY page_no
    UNION ALL
    SELECT DISTINCT page_no, 2, repeat('-', (SELECT rule FROM layout)) FROM paged
    UNION ALL
    SELECT page_no, 2 + row_number() OVER (PARTITION BY page_no ORDER BY term),
        term || repeat(' ', 15 - length(term)) || string_agg(
            cell || repeat(' ', (SELECT width FROM layout) - length(cell)), '' ORDER BY doc_order
        )
    FROM (
        SELECT page_no, term, doc_order, coalesce(shown, (SELECT zero FROM layout)) AS cell
        FROM page_terms JOIN paged USING (page_no) LEFT JOIN cells USING (doc_id, term)
    )
    GROUP BY page_no, term
)
