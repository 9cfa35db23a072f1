-- The long, repeated words of `occurrences`, each with its neighbours, its form and its root.
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), shortened AS (
    SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), commonest AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS most
    FROM pairs JOIN words ON other = words.word
    GROUP BY pairs.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN most >= 10 * n THEN other END AS form,
           CASE WHEN most >= 10 * n THEN most END AS form_n
    FROM words LEFT JOIN commonest USING (word)
), chains AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL
    SELECT chains.word, formed.word, formed.form FROM chains JOIN formed ON next = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE next IS NULL
