WITH @corpus,
@logged,
@query_weights
SELECT query_id, term, qtf, idf, qtf * idf AS raw_weight, query_weight AS log_weight, query_length,
    query_unit
FROM asked JOIN query_weights USING (query_text)
