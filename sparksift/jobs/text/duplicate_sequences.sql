WITH texts AS (
    SELECT product_id, coalesce(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'), []) AS terms FROM products
), repeats AS (
    SELECT product_id, start FROM (SELECT *, unnest(range(len(terms) - 5)) AS start FROM texts)
    QUALIFY row_number() OVER (PARTITION BY terms[start + 1:start + 6] ORDER BY product_id, start) > 1
), covered AS (
    SELECT product_id, count(DISTINCT pos) AS positions, min(pos) AS first_pos
    FROM (SELECT product_id, unnest(range(start, start + 6)) AS pos FROM repeats) GROUP BY product_id
)
SELECT product_id, len(terms)::INT AS tokens, coalesce(positions, 0)::INT AS duplicate_tokens,
    first_pos::INT AS first_duplicate_pos
FROM texts LEFT JOIN covered USING (product_id)
