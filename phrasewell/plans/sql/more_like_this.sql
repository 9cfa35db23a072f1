WITH @saved_results,
seeds AS MATERIALIZED (
    SELECT doc_id AS seed_file, term, unit_weight AS seed_weight
    FROM weights WHERE doc_id IN (SELECT doc_id FROM results WHERE rank = 1)
),
likeness AS (
    SELECT seed_file, doc_id, sum(seed_weight * unit_weight) AS score
    FROM seeds JOIN weights USING (term) WHERE doc_id <> seed_file
    GROUP BY ALL HAVING score > 0
)
SELECT seed_file, row_number() OVER (PARTITION BY seed_file @best_first) AS rank,
    doc_id AS file_name, score
FROM likeness JOIN catalog USING (doc_id) QUALIFY rank <= 10
