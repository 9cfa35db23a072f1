WITH @corpus,
layout AS (SELECT 12 AS width, 80 AS rule, '0.000000' AS zero),
cells AS (SELECT doc_id, term, printf('%.6f', weight) AS shown FROM weights),
@matrix_pages
SELECT * FROM pages
