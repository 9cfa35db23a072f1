asked AS (SELECT * FROM saved_searches),
@parse
