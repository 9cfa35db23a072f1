WITH @corpus,
@logged,
@substring_hits,
@match,
required AS (
    SELECT query_text, unnest(word_lists[:if(operator = 'AND', 2, 1)]) AS words
    FROM searches ANTI JOIN matches USING (query_text)
),
reasons AS (
    SELECT query_text,
        CASE WHEN bool_or(word NOT IN (SELECT term FROM terms)) THEN 'unknown_word'
            WHEN bool_or(phrase NOT IN (SELECT phrase FROM hits)) THEN 'phrase_not_found'
            ELSE 'removed_by_operator' END AS reason
    FROM (
        SELECT query_text, array_to_string(words, ' ') AS phrase, unnest(words) AS word
        FROM required
    )
    GROUP BY query_text
)
SELECT query_text, reason, count(DISTINCT query_id) AS n_queries,
    count(DISTINCT user_id) AS n_users, make_timestamp(epoch_us(max(asked_at))) AS last_asked_at
FROM reasons JOIN query_log USING (query_text) GROUP BY ALL
