WITH @corpus,
layout AS (SELECT 8 AS width, 80 AS rule, '0' AS zero),
cells AS (SELECT doc_id, term, tf::VARCHAR AS shown FROM postings),
@matrix_pages
SELECT * FROM pages
