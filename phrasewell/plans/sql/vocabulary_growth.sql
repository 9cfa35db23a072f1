WITH @corpus,
dated AS (
    SELECT doc_id, term, tf,
        date_trunc('month', make_timestamp(epoch_us(modified_at)))::DATE AS month_start,
        min(month_start) OVER (PARTITION BY term) AS first_month
    FROM postings JOIN docs USING (doc_id) WHERE modified_at IS NOT NULL
),
months AS (
    SELECT month_start, count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_tokens,
        count(DISTINCT term) AS n_terms,
        count(DISTINCT term) FILTER (month_start = first_month) AS n_new_terms
    FROM dated GROUP BY ALL
)
SELECT *, (sum(n_tokens) OVER (ORDER BY month_start))::BIGINT AS total_tokens,
    (sum(n_new_terms) OVER (ORDER BY month_start))::BIGINT AS total_terms
FROM months
