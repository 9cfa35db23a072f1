WITH @corpus
SELECT 2 + row_number() OVER (ORDER BY term) AS line_no,
    term || repeat(' ', 20 - length(term)) || printf('%-15.6f', idf) AS line, term, df, idf
FROM terms
UNION ALL SELECT 1, printf('%-20s%-15s', 'Term', 'IDF'), NULL, NULL, NULL
UNION ALL SELECT 2, repeat('-', 80), NULL, NULL, NULL
