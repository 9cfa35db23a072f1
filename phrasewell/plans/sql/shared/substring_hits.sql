holders_of_longest_word AS MATERIALIZED (
    SELECT DISTINCT phrase, scope, doc_id
    FROM asked_phrases JOIN positions ON term = list_max([(length(w), w) FOR w IN words])[2]
),
hits AS MATERIALIZED (
    SELECT phrase, scope, doc_id FROM holders_of_longest_word JOIN docs USING (scope, doc_id)
    WHERE contains(body, ' ' || phrase || ' ')
)
