WITH @corpus,
@logged,
slots AS (
    SELECT phrase, unnest(words) AS word, generate_subscripts(words, 1) AS word_no,
        len(words) AS n_words
    FROM asked_phrases
    WHERE phrase IN (SELECT first_phrase FROM searches) AND regexp_matches(phrase, '[^ ]\*( |$)')
),
fitting AS (
    SELECT slots.*, term
    FROM slots JOIN terms ON if(word LIKE '_%*', starts_with(term, word[:-2]), term = word)
),
runs AS (
    SELECT phrase, doc_id, position - word_no AS start, n_words,
        string_agg(term, ' ' ORDER BY word_no) AS hit
    FROM fitting JOIN positions USING (term)
    GROUP BY ALL HAVING count(*) = n_words
)
SELECT phrase, doc_id AS file_name, count(*) AS n_hits, arg_min(hit, start) AS first_hit
FROM runs GROUP BY ALL
