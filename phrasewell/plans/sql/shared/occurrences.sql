@slots,
wanted AS MATERIALIZED (SELECT * FROM hits JOIN slots USING (phrase)),
occurrences AS (
    SELECT phrase, doc_id, (position - word_no + 1)::INT AS start, n_words
    FROM wanted JOIN positions USING (doc_id, term)
    GROUP BY ALL HAVING count(*) = n_words
)
