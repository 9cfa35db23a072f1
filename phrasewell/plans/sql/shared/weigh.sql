postings AS (
    SELECT scope, doc_id, term, count(*) AS tf, list(position ORDER BY position) AS positions
    FROM positions GROUP BY ALL
),
sizes AS (
    SELECT scope, count(DISTINCT doc_id) AS n, sum(tf) AS all_tokens FROM postings GROUP BY ALL
),
terms AS (
    SELECT scope, term, count(*) AS df, log10(any_value(n) / count(*)) AS idf
    FROM postings JOIN sizes USING (scope) GROUP BY scope, term
),
weighted AS MATERIALIZED (
    SELECT *, tf * idf AS weight FROM postings JOIN terms USING (scope, term)
),
lengths AS (
    SELECT scope, doc_id, sum(tf) AS n_tokens, sqrt(sum(weight ^ 2)) AS doc_length
    FROM weighted GROUP BY ALL
),
weights AS (
    SELECT *, coalesce(weight / nullif(doc_length, 0), 0) AS unit_weight
    FROM weighted JOIN lengths USING (scope, doc_id)
),
labels AS (
    SELECT DISTINCT doc_id, 'doc' || replace(doc_id::VARCHAR, '.txt', '') AS label FROM lengths
),
catalog AS (
    SELECT *, row_number() OVER (ORDER BY @doc_no NULLS LAST, doc_id) AS doc_order FROM labels
)
