WITH @corpus,
blocked AS (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) + 999) // 1000 AS block_no
    FROM weights
)
SELECT term, block_no, df,
    list({'file_name': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM blocked GROUP BY ALL
