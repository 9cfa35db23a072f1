WITH @corpus,
@logged,
unknown_words AS (
    SELECT word, count(DISTINCT query_id) AS n_queries
    FROM (
        SELECT query_id, unnest(flatten(word_lists)) AS word
        FROM asked JOIN searches USING (query_text)
    )
    WHERE word NOT IN (SELECT term FROM terms) GROUP BY ALL
),
-- levenshtein counts bytes, of which one edit changes up to four, so it only narrows the field.
near AS (
    SELECT word, term, df, unnest(range(length(word) + 1)) AS i
    FROM (SELECT word, length(word) + unnest([-1, 0, 1]) AS term_length FROM unknown_words)
    JOIN terms ON length(term) = term_length
    WHERE levenshtein(word, term) <= 4
),
candidates AS (
    SELECT DISTINCT word, term, df FROM near
    WHERE left(word, i) = left(term, i) AND (
        substr(word, i + 2) IN (substr(term, i + 1), substr(term, i + 2))
        OR substr(word, i + 1) = substr(term, i + 2)
    )
)
SELECT word, n_queries, count(term) AS n_candidates,
    first(term ORDER BY df DESC, term) AS suggestion, max(df) AS suggestion_df
FROM unknown_words LEFT JOIN candidates USING (word) GROUP BY ALL
