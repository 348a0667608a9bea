SELECT review_id, product_id, stars, ln(2 + greatest(popularity, 0)) AS score
FROM reviews JOIN products USING (product_id) WHERE department = 'outdoor' AND price >= 50
