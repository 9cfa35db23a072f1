examples AS (
    SELECT query_text, doc_id, count(*) OVER (PARTITION BY query_text) AS n_examples
    FROM previous WHERE rank <= 5
),
kept AS (
    SELECT query_text, term, sum(part) AS value
    FROM (
        SELECT query_text, term, query_unit AS part
        FROM query_weights SEMI JOIN examples USING (query_text)
        UNION ALL
        SELECT query_text, term, 0.75 * unit_weight / n_examples
        FROM examples JOIN weights USING (doc_id)
    )
    GROUP BY query_text, term HAVING value > 0
    QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY round(value, 9) DESC, term) <= 20
),
units AS (SELECT *, value / sqrt(sum(value ^ 2) OVER (PARTITION BY query_text)) AS unit FROM kept)
SELECT *, row_number() OVER (PARTITION BY query_text @best_first) AS rank
FROM (
    SELECT query_text, doc_id, sum(unit * unit_weight) AS score
    FROM units JOIN weights USING (term) GROUP BY ALL
)
JOIN catalog USING (doc_id)
