WITH @corpus,
@logged,
@substring_hits,
@rank
SELECT query_id, rank, doc_id AS file_name, score,
    count(*) OVER (PARTITION BY query_id) AS n_matches
FROM results QUALIFY rank <= 10
