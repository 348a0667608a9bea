WITH tokens AS (
    SELECT review_id, generate_subscripts(words, 1) - 1 AS pos,
        split_part(lower(regexp_replace(unnest(words), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')), '''', 1) AS word
    FROM (SELECT review_id, regexp_extract_all(body, '[^\s\v]+') AS words FROM reviews)
), kept AS (
    SELECT review_id, min(pos)::INT AS pos, left(word, 8) AS term FROM tokens
    WHERE length(word) >= 3 AND NOT regexp_full_match(word, '[0-9]+')
        AND word NOT IN (SELECT match_text FROM text_rules WHERE kind = 'stop')
    GROUP BY review_id, term
)
SELECT *, false AS is_reversed FROM kept
UNION ALL SELECT review_id, pos, reverse(term), true FROM kept WHERE length(term) >= 6 AND reverse(term) <> term
