matches AS MATERIALIZED (
    SELECT query_text, a.scope, a.doc_id
    FROM searches
    JOIN hits a ON a.phrase = first_phrase
    LEFT JOIN hits b ON b.phrase = second_phrase AND b.scope = a.scope AND b.doc_id = a.doc_id
    WHERE second_phrase IS NULL OR (operator = 'AND') = (b.doc_id IS NOT NULL)
)
