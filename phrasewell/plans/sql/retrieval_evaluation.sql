WITH @topic_results,
judged AS (
    SELECT topic_id, rank, grade,
        count(grade) OVER (PARTITION BY topic_id ORDER BY rank) / rank AS precision_here
    FROM results LEFT JOIN relevant USING (topic_id, doc_id)
)
SELECT topic_id, count(rank) AS n_matches, coalesce(ideal.n_relevant, 0) AS n_relevant,
    count(grade) FILTER (rank <= 10) / 10 AS precision_at_10,
    count(grade) / ideal.n_relevant AS recall,
    coalesce(sum(precision_here) FILTER (grade > 0), 0) / ideal.n_relevant AS average_precision,
    coalesce(sum(grade / log2(rank + 1)) FILTER (rank <= 10), 0) / ideal_gain AS ndcg_at_10
FROM test_topics LEFT JOIN ideal USING (topic_id) LEFT JOIN judged USING (topic_id)
GROUP BY topic_id, ideal.n_relevant, ideal_gain
