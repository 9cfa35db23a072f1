WITH @archives,
positions AS (SELECT '' AS scope, label AS doc_id, position, term FROM current_claims),
@weigh,
@saved,
@slots,
hits AS (
    SELECT DISTINCT phrase, scope, doc_id FROM slots JOIN positions USING (term)
    GROUP BY phrase, scope, doc_id, n_words, position - word_no HAVING count(*) = n_words
),
@rank
SELECT search_id, doc_id AS label, score, rank FROM results
