WITH found AS (
    SELECT product_id, 'url' AS token_type,
        rtrim(unnest(regexp_extract_all(description, '(?i)https?://[^\s\v]*')), '.,;:!?)') AS token
    FROM products
    UNION ALL
    SELECT product_id, 'email', unnest(regexp_extract_all(
        regexp_replace(description, '(?i)https?://[^\s\v]*', ' ', 'g'),
        '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'
    ))
    FROM products
)
SELECT token_type, lower(token) AS term, count(DISTINCT product_id) AS df, count(*) AS ttf FROM found GROUP BY 1, 2
