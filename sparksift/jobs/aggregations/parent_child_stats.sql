WITH pairs AS (
    SELECT 'children' AS direction, department AS bucket_key, product_id, price, review_id, stars
    FROM products LEFT JOIN reviews USING (product_id)
    UNION ALL
    SELECT 'parent', stars::VARCHAR, product_id, price, review_id, stars FROM products JOIN reviews USING (product_id)
)
SELECT direction, bucket_key, count(DISTINCT product_id) AS parent_docs, count(review_id) AS child_docs,
    avg(price) FILTER (is_first) AS avg_price, avg(stars) AS avg_stars
FROM (SELECT *, row_number() OVER (PARTITION BY direction, bucket_key, product_id) = 1 AS is_first FROM pairs)
WHERE bucket_key IS NOT NULL GROUP BY direction, bucket_key
