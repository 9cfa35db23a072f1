sources AS (SELECT '' AS scope, doc_id, text FROM documents),
@tokenize,
@weigh,
@parse,
@substring_hits,
@rank
