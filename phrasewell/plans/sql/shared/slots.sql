slots AS (
    SELECT phrase, unnest(words) AS term, generate_subscripts(words, 1) AS word_no,
        len(words) AS n_words
    FROM asked_phrases
)
