docs AS (
    SELECT *, ' ' || array_to_string(tokens, ' ') || ' ' AS body
    FROM (
        SELECT * EXCLUDE (text), regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens
        FROM sources
    )
    WHERE len(tokens) > 0
),
positions AS (
    SELECT scope, doc_id, generate_subscripts(tokens, 1)::INT AS position, unnest(tokens) AS term
    FROM docs
)
