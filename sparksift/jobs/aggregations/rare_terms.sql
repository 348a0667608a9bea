SELECT tag, count(*) AS doc_count, min(product_id) AS first_product_id
FROM (SELECT DISTINCT product_id, unnest(tags) AS tag FROM products)
WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) <= 2
