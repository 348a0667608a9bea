WITH tokens AS (
    SELECT review_id, unnest(terms) AS a, unnest(terms[2:]) AS b, unnest(terms[3:]) AS c
    FROM (SELECT review_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS terms FROM reviews)
), stops AS (
    SELECT match_text FROM text_rules WHERE kind = 'stop'
), runs AS (
    SELECT review_id, a || ' ' || b AS shingle, 2 AS words, a IN (FROM stops) OR b IN (FROM stops) AS is_common_gram
        FROM tokens
    UNION ALL SELECT review_id, a || ' ' || b || ' ' || c, 3, false FROM tokens
)
SELECT shingle, words, count(*) AS ttf, count(DISTINCT review_id) AS df, is_common_gram
FROM runs WHERE shingle IS NOT NULL GROUP BY shingle, words, is_common_gram
