WITH @saved_results,
best AS (SELECT search_id, doc_id, rank FROM results WHERE rank <= 10),
used AS (SELECT DISTINCT search_id, term FROM best JOIN postings USING (doc_id)),
cells AS (
    SELECT search_id, term, rank, unnest(['tf', 'weight', 'unit_weight']) AS measure,
        coalesce(unnest([tf, weight, unit_weight]), 0) AS value
    FROM used JOIN best USING (search_id) LEFT JOIN weights USING (doc_id, term)
)
SELECT search_id, measure, term, d[1] AS d1, d[2] AS d2, d[3] AS d3, d[4] AS d4, d[5] AS d5,
    d[6] AS d6, d[7] AS d7, d[8] AS d8, d[9] AS d9, d[10] AS d10
FROM (SELECT search_id, measure, term, list(value ORDER BY rank) AS d FROM cells GROUP BY ALL)
