WITH runs AS (
    SELECT DISTINCT product_id, unnest(terms) || ' ' || unnest(terms[2:]) || ' ' || unnest(terms[3:]) AS shingle
    FROM (SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products)
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM runs WHERE shingle IS NOT NULL
)
SELECT a.product_id AS left_id, b.product_id AS right_id, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b ON a.shingle = b.shingle AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size HAVING jaccard >= 0.8
