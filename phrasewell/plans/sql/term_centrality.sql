WITH RECURSIVE @corpus,
@neighbours,
links AS MATERIALIZED (
    SELECT term, other, count(*) AS weight
    FROM (
        SELECT unnest([first_term, second_term]) AS term, unnest([second_term, first_term]) AS other
        FROM neighbours WHERE first_term <> second_term
    )
    GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT term, coalesce(sum(weight), 0)::BIGINT AS link_weight, count(*) OVER () AS v
    FROM terms LEFT JOIN links USING (term) GROUP BY term
),
walk AS (
    SELECT 0 AS step, term, link_weight, v, 1 / v AS score FROM nodes
    UNION ALL
    SELECT step + 1, term, link_weight, v,
        0.15 / v + 0.85 * (coalesce(received, 0) + sum(if(link_weight = 0, score, 0)) OVER () / v)
    FROM walk
    LEFT JOIN (
        SELECT other AS term, sum(score * weight / link_weight) AS received
        FROM walk JOIN links USING (term) GROUP BY other
    ) USING (term)
    WHERE step < 20
)
SELECT term, link_weight, score FROM walk WHERE step = 20
