WITH @saved_results,
@occurrences,
located AS (
    SELECT search_id, rank, r.doc_id, n_words, min(start) AS position
    FROM results r
    JOIN searches USING (query_text)
    JOIN occurrences o ON phrase = first_phrase AND o.doc_id = r.doc_id
    WHERE rank <= 10 GROUP BY ALL
)
SELECT search_id, rank, doc_id AS file_name, position,
    array_to_string(
        tokens[greatest(position - 5, 1):position - 1]
        || ['[' || array_to_string(tokens[position:position + n_words - 1], ' ') || ']']
        || tokens[position + n_words:position + n_words + 4], ' '
    ) AS snippet
FROM located JOIN docs USING (doc_id)
