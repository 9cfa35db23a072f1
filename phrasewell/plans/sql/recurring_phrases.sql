WITH RECURSIVE @corpus,
grown AS (
    SELECT doc_id, position AS last_position, term AS phrase, 1 AS n_words, 0::BIGINT AS df
    FROM positions
    UNION ALL
    SELECT g.doc_id, position, phrase || ' ' || term, n_words + 1,
        count(DISTINCT g.doc_id) OVER (PARTITION BY phrase, term) AS longer_df
    FROM grown g JOIN positions p ON p.doc_id = g.doc_id AND position = last_position + 1
    QUALIFY longer_df >= 10 AND 100 * longer_df >= (SELECT count(*) FROM docs)
),
frequent AS (SELECT DISTINCT phrase, n_words, df FROM grown WHERE n_words > 1)
SELECT * FROM frequent f
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.n_words = f.n_words + 1 AND longer.df = f.df
        AND (starts_with(longer.phrase, f.phrase || ' ')
            OR ends_with(longer.phrase, ' ' || f.phrase))
)
