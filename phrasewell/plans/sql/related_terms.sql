WITH @corpus,
@saved,
holders AS MATERIALIZED (SELECT * FROM weights WHERE term IN (SELECT phrase FROM asked_phrases)),
overlaps_with AS (
    SELECT a.term AS word, b.term AS related_term, count(*) AS n_shared,
        count(*) / (a.df + b.df - count(*)) AS jaccard
    FROM holders a JOIN weights b ON a.doc_id = b.doc_id AND a.term <> b.term
    GROUP BY a.term, a.df, b.term, b.df
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY jaccard DESC, related_term) AS rank,
    related_term, n_shared, jaccard
FROM overlaps_with QUALIFY rank <= 10
