WITH @corpus,
@logged,
@substring_hits,
@match,
match_counts AS (SELECT query_text, count(*) AS n_matches FROM matches GROUP BY ALL),
kept AS (
    SELECT user_id, asked_at, query_id, n_matches,
        concat('"', first_phrase, '"', ' ' || operator || ' "' || second_phrase || '"') AS search
    FROM asked JOIN searches USING (query_text) LEFT JOIN match_counts USING (query_text)
    WHERE user_id IS NOT NULL AND asked_at IS NOT NULL
),
neighbours AS (
    SELECT user_id, lag(search) OVER turn AS earlier, search AS suggestion, n_matches,
        epoch_us(asked_at) - epoch_us(lag(asked_at) OVER turn) AS micros_apart
    FROM kept WINDOW turn AS (PARTITION BY user_id ORDER BY asked_at, query_id)
),
moves AS (
    SELECT earlier AS search, suggestion, count(DISTINCT user_id) AS n_users, n_matches
    FROM neighbours
    WHERE micros_apart <= 1800000000 AND earlier != suggestion AND n_matches > 0 GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY n_users DESC, suggestion) AS rank,
    suggestion, n_users, n_matches
FROM moves QUALIFY rank <= 5
