WITH @saved_results,
facets AS (
    SELECT doc_id, unnest(['collection', 'year']) AS facet,
        unnest([collection_name, year(make_timestamp(epoch_us(modified_at)))::VARCHAR])
            AS facet_value
    FROM docs
)
SELECT search_id, facet, facet_value, count(*) AS n_matches, avg(score) AS mean_score,
    arg_min(doc_id, rank) AS best_file
FROM results JOIN facets USING (doc_id) GROUP BY ALL
