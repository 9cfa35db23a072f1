WITH @saved_results,
rescored AS (
    SELECT search_id, doc_id, doc_order, rank AS cosine_rank,
        sum(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * n_tokens / (all_tokens / n)))
        ) AS score
    FROM results
    JOIN scoring_words USING (query_text)
    JOIN weights USING (scope, doc_id, term)
    JOIN sizes USING (scope)
    GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id @best_first) AS rank,
    doc_id AS file_name, score, cosine_rank
FROM rescored QUALIFY rank <= 10
