typed_words AS (
    SELECT query_text, term, (1 + log10(count(*))) * any_value(idf) AS query_weight
    FROM (
        SELECT query_text, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}_]+')) AS term
        FROM (SELECT DISTINCT query_text FROM asked)
    )
    JOIN terms USING (term)
    WHERE idf > 0
    GROUP BY query_text, term
),
typed_units AS (
    SELECT *, query_weight / sqrt(sum(query_weight ^ 2) OVER (PARTITION BY query_text)) AS unit
    FROM typed_words
),
free_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_text @best_first) AS rank
    FROM (
        SELECT query_text, doc_id, sum(unit * unit_weight) AS score
        FROM typed_units JOIN weights USING (term) GROUP BY ALL
    )
    JOIN catalog USING (doc_id)
)
