WITH @corpus,
@neighbours
SELECT first_term, second_term, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_documents,
    log10(
        count(*) * sum(count(*)) OVER ()
        / sum(count(*)) OVER (PARTITION BY first_term)
        / sum(count(*)) OVER (PARTITION BY second_term)
    ) AS pmi
FROM neighbours GROUP BY first_term, second_term QUALIFY n_occurrences >= 5
