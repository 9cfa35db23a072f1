WITH @corpus,
@logged,
@substring_hits,
@occurrences
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, term) AS rank,
    term AS next_term, count(*) AS n_occurrences
FROM occurrences o JOIN positions p ON p.doc_id = o.doc_id AND position = start + n_words
WHERE phrase IN (SELECT first_phrase FROM searches)
GROUP BY phrase, term QUALIFY rank <= 3
