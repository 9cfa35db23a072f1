@match,
@query_weights,
products AS (
    SELECT q.*, doc_id, coalesce(tf, 0) AS tf, query_unit * coalesce(unit_weight, 0) AS product
    FROM matches
    JOIN query_weights q USING (query_text, scope)
    LEFT JOIN weights USING (scope, doc_id, term)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_text, scope @best_first) AS rank
    FROM (SELECT query_text, scope, doc_id, sum(product) AS score FROM products GROUP BY ALL)
    JOIN catalog USING (doc_id)
),
results AS (SELECT * FROM asked JOIN ranked USING (query_text))
