split AS (
    SELECT query_text,
        regexp_extract_all(coalesce(query_text, ''), '"([^"\n]*)"', 1) AS phrases,
        CASE WHEN query_text LIKE '%AND NOT%' THEN 'AND NOT'
            WHEN query_text LIKE '%AND%' THEN 'AND' END AS operator,
        [regexp_extract_all(lower(p), '[^@space]+') FOR p IN phrases] AS word_lists
    FROM (SELECT DISTINCT query_text FROM asked)
),
parsed AS (
    SELECT *,
        array_to_string(word_lists[1], ' ') AS first_phrase,
        if(operator IS NULL, NULL, array_to_string(word_lists[2], ' ')) AS second_phrase,
        CASE WHEN NOT regexp_matches(coalesce(query_text, ''), '[^@space]') THEN 'blank'
            WHEN len(phrases) = 0 THEN 'no_phrase'
            WHEN len(word_lists[1]) = 0 THEN 'empty_phrase'
            WHEN operator IS NOT NULL AND len(word_lists[2]) = 0 THEN 'empty_phrase'
            ELSE 'ok' END AS status
    FROM split
),
searches AS (SELECT * FROM parsed WHERE status = 'ok'),
asked_phrases AS (
    SELECT DISTINCT words, array_to_string(words, ' ') AS phrase
    FROM (SELECT unnest(word_lists) AS words FROM searches)
),
scoring_words AS (
    SELECT query_text, term, count(*) AS qtf
    FROM (
        SELECT query_text, unnest(if(operator = 'AND', flatten(word_lists), word_lists[1])) AS term
        FROM searches
    )
    GROUP BY ALL
)
