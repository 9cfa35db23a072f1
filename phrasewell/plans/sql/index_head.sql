WITH @corpus
SELECT row_number() OVER (ORDER BY term) AS line_no, term,
    term || ' ' || string_agg(
        label || ': ' || array_to_string(positions, ', '), '; ' ORDER BY label, doc_id
    ) AS line
FROM postings JOIN catalog USING (doc_id)
GROUP BY term QUALIFY line_no <= 10
