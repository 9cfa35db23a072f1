@corpus,
asked AS (SELECT * FROM test_topics),
@parse,
@substring_hits,
@rank,
relevant AS (
    SELECT topic_id, doc_id, max(grade) AS grade
    FROM judgments JOIN docs ON doc_id = file_name
    WHERE grade BETWEEN 0 AND 3
    GROUP BY topic_id, doc_id HAVING max(grade) >= 1
),
ideal AS (
    SELECT topic_id, count(*) AS n_relevant,
        sum(grade / log2(place + 1)) FILTER (place <= 10) AS ideal_gain
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY grade DESC) AS place
        FROM relevant
    )
    GROUP BY ALL
)
