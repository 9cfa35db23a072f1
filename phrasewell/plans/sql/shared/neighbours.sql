neighbours AS (
    SELECT doc_id, term AS first_term,
        lead(term) OVER (PARTITION BY doc_id ORDER BY position) AS second_term
    FROM positions QUALIFY second_term IS NOT NULL
)
