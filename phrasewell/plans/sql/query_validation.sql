WITH @logged
SELECT query_id, phrases, operator, coalesce(word_lists[1], []) AS first_words, status
FROM asked JOIN parsed ON asked.query_text IS NOT DISTINCT FROM parsed.query_text
