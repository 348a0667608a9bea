WITH places AS (
    SELECT *, unnest(generate_series(1, length(term))) AS i
    FROM (SELECT product_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM products)
), grams AS (
    SELECT 'ngram' AS kind, substr(term, i, 3) AS gram, term, product_id FROM places WHERE i + 2 <= length(term)
    UNION ALL SELECT 'edge', left(term, i), term, product_id FROM places WHERE i BETWEEN 2 AND 5
    UNION ALL SELECT 'cjk', substr(term, i, 2), term, product_id FROM places
    WHERE regexp_full_match(substr(term, i, 2), '[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]{2}')
)
SELECT kind, gram, count(DISTINCT term) AS terms, count(DISTINCT product_id) AS df FROM grams GROUP BY kind, gram
