query_weights AS (
    SELECT *, coalesce(query_weight / nullif(query_length, 0), 0) AS query_unit
    FROM (
        SELECT query_text, scope, term, qtf, idf, (1 + log10(qtf)) * idf AS query_weight,
            sqrt(sum(query_weight ^ 2) OVER (PARTITION BY query_text, scope)) AS query_length
        FROM scoring_words JOIN terms USING (term)
    )
)
