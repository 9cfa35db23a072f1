WITH @corpus,
@logged
SELECT phrase, a.doc_id AS file_name, min(abs(a.position - b.position)) AS distance,
    bool_or(b.position = a.position + 1) AS is_exact
FROM asked_phrases
JOIN positions a ON a.term = words[1]
JOIN positions b ON b.term = words[2] AND b.doc_id = a.doc_id AND b.position <> a.position
WHERE len(words) = 2 AND phrase IN (SELECT first_phrase FROM searches)
GROUP BY ALL HAVING distance <= 5
