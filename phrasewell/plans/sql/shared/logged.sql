asked AS (SELECT DISTINCT * FROM query_log),
@parse
