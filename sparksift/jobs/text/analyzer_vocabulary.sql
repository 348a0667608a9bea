WITH analyzed AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS standard,
        regexp_extract_all(lower(title), '\p{L}+') AS simple, simple AS stop,
        [lower(token) FOR token IN regexp_extract_all(title, '[A-Za-z0-9_]+')] AS pattern,
        regexp_extract_all(title, '[^\s\v]+') AS whitespace, regexp_extract_all(title, '[^\s\v,-]+') AS char_group,
        regexp_extract_all(title, '[0-9]+') AS simple_pattern, [title] AS keyword
    FROM products
), tokens AS (
    SELECT analyzer, product_id, unnest(terms) AS term
    FROM (UNPIVOT analyzed ON COLUMNS(* EXCLUDE (product_id)) INTO NAME analyzer VALUE terms)
)
SELECT analyzer, term, count(DISTINCT product_id) AS df, count(*) AS ttf FROM tokens
WHERE term <> '' AND (analyzer <> 'stop' OR term NOT IN (SELECT match_text FROM text_rules WHERE kind = 'stop'))
GROUP BY analyzer, term
