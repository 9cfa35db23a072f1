WITH @topic_results,
schemes AS (
    SELECT doc_scheme, unnest(['raw', 'log']) AS query_scheme
    FROM (SELECT unnest(['raw', 'log', 'binary']) AS doc_scheme)
),
doc_units AS (
    SELECT *, w / nullif(sqrt(sum(w ^ 2) OVER (PARTITION BY doc_id, doc_scheme)), 0) AS d
    FROM (
        SELECT doc_id, term, unnest(['raw', 'log', 'binary']) AS doc_scheme,
            unnest([tf, 1 + log10(tf), 1]) * idf AS w
        FROM weights
    )
),
query_units AS (
    SELECT *, w / nullif(sqrt(sum(w ^ 2) OVER (PARTITION BY query_text, query_scheme)), 0) AS q
    FROM (
        SELECT query_text, term, unnest(['raw', 'log']) AS query_scheme,
            unnest([qtf, 1 + log10(qtf)]) * idf AS w
        FROM query_weights
    )
),
reranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY topic_id, doc_scheme, query_scheme @best_first) AS rank
    FROM (
        SELECT topic_id, doc_scheme, query_scheme, doc_id, doc_order,
            coalesce(sum(d * q), 0) AS score
        FROM results JOIN query_units USING (query_text) JOIN doc_units USING (doc_id, term)
        GROUP BY ALL
    )
),
found AS (
    SELECT *,
        row_number() OVER (PARTITION BY topic_id, doc_scheme, query_scheme ORDER BY rank) AS nth
    FROM reranked JOIN relevant USING (topic_id, doc_id) JOIN ideal USING (topic_id)
),
totals AS (
    SELECT doc_scheme, query_scheme, (SELECT count(*) FROM ideal) AS n_topics,
        coalesce(sum(nth / rank / n_relevant), 0) AS precisions,
        coalesce(sum(grade / log2(rank + 1) / ideal_gain) FILTER (rank <= 10), 0) AS gains
    FROM schemes LEFT JOIN found USING (doc_scheme, query_scheme)
    GROUP BY doc_scheme, query_scheme
)
SELECT doc_scheme, query_scheme, n_topics,
    precisions / nullif(n_topics, 0) AS mean_average_precision,
    gains / nullif(n_topics, 0) AS mean_ndcg_at_10
FROM totals
