WITH asked AS (SELECT '"of the" AND "in the"' AS query_text),
@document_results
SELECT doc_id, score, rank FROM results
