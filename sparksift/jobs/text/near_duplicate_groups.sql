WITH runs AS (
    SELECT DISTINCT product_id, unnest(terms) || ' ' || unnest(terms[2:]) || ' ' || unnest(terms[3:]) AS shingle
    FROM (SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products)
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM runs WHERE shingle IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sets AS a JOIN sets AS b USING (shingle) GROUP BY a.product_id, b.product_id, a.size, b.size
)
SELECT product_id, min(other_id) FILTER (jaccard = 1) AS group_id, count(*) FILTER (jaccard = 1) AS copies,
    min(other_id) AS first_similar_id
FROM pairs WHERE jaccard >= 0.8 GROUP BY product_id
