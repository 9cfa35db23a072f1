WITH @corpus,
@logged,
@substring_hits,
@occurrences
SELECT phrase, doc_id AS file_name, count(*) AS n_hits, min(start) AS first_position
FROM occurrences WHERE n_words > 1 GROUP BY ALL
