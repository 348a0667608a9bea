WITH typed AS (
    SELECT search_id, department, trim(regexp_replace(lower(query_text), '[\s\v]+', ' ', 'g'), ' ') AS text
        FROM searches
), titles AS (
    SELECT product_id, department, coalesce(popularity, 0) AS weight,
        trim(regexp_replace(lower(title), '[\s\v]+', ' ', 'g'), ' ') AS suggestion
    FROM products
), completions AS (
    SELECT search_id, suggestion, product_id, weight FROM typed JOIN titles ON starts_with(suggestion, text)
    WHERE text <> '' AND (typed.department IS NULL OR typed.department = titles.department)
    QUALIFY row_number() OVER (PARTITION BY search_id, suggestion ORDER BY weight DESC, product_id) = 1
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY weight DESC, product_id))::INT AS rank,
    suggestion, product_id, weight
FROM completions QUALIFY rank <= 5
