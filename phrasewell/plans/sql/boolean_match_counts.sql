WITH @corpus,
@logged,
@substring_hits,
matched AS (SELECT phrase, list(doc_id) AS ids FROM hits GROUP BY ALL)
SELECT first_phrase, second_phrase, coalesce(len(a.ids), 0) AS n_first,
    coalesce(len(b.ids), 0) AS n_second, coalesce(len(list_intersect(a.ids, b.ids)), 0) AS n_and,
    n_first - n_and AS n_and_not
FROM (SELECT DISTINCT first_phrase, second_phrase FROM searches WHERE second_phrase IS NOT NULL)
LEFT JOIN matched a ON a.phrase = first_phrase
LEFT JOIN matched b ON b.phrase = second_phrase
