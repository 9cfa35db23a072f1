WITH @corpus,
usage AS (SELECT term, count(*) AS df, sum(tf) AS seen FROM postings GROUP BY ALL)
SELECT (2 ^ floor(log2(df)))::BIGINT AS df_from, count(*) AS n_terms,
    sum(df)::BIGINT AS n_postings, sum(seen)::BIGINT AS n_tokens,
    sum(seen) / (SELECT count(*) FROM positions) AS token_share,
    first(term ORDER BY seen DESC, term) AS top_term
FROM usage GROUP BY df_from
