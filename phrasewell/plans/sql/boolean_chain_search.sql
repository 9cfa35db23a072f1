WITH @corpus,
@logged,
@substring_hits,
chains AS (
    SELECT query_text, word_lists,
        [trim(regexp_replace(gap, '[@space]+', ' ', 'g'))
            FOR gap IN regexp_split_to_array(query_text, '"[^"\n]*"')] AS gaps
    FROM searches
    WHERE len(phrases) > 1 AND NOT list_contains([len(w) FOR w IN word_lists], 0)
),
steps AS (
    SELECT query_text, generate_subscripts(word_lists, 1) AS step_no,
        array_to_string(unnest(word_lists), ' ') AS phrase, unnest(['OR'] || gaps[2:-2]) AS operator
    FROM chains
    WHERE gaps[1] = '' AND gaps[-1] = '' AND list_has_all(['AND', 'OR', 'AND NOT'], gaps[2:-2])
),
outcomes AS (
    SELECT query_text, doc_id, step_no, operator, hits.scope IS NOT NULL AS matched
    FROM (SELECT DISTINCT query_text, doc_id FROM steps JOIN hits USING (phrase))
    JOIN steps USING (query_text)
    LEFT JOIN hits USING (phrase, doc_id)
)
-- A document is in the final set if it was last added after it was last removed.
SELECT query_text, doc_id AS file_name, count(*) FILTER (matched)::INT AS n_phrases_matched
FROM outcomes GROUP BY query_text, doc_id
HAVING max(step_no) FILTER (operator = 'OR' AND matched)
    > coalesce(max(step_no) FILTER (operator <> 'OR' AND matched = (operator = 'AND NOT')), 0)
