WITH offered AS (
    SELECT product_id, place, offer.*, if(offer.in_stock AND offer.price < 50, 50 - offer.price, NULL) AS score
    FROM (SELECT product_id, unnest(offers) AS offer, generate_subscripts(offers, 1) - 1 AS place FROM products)
)
SELECT product_id, count(score)::INT AS inner_hits, avg(score) AS score_avg, max(score) AS score_max,
    min(score) AS score_min, sum(score) AS score_sum,
    (first(place ORDER BY price, place) FILTER (score IS NOT NULL))::INT AS best_offset,
    first(seller ORDER BY price, place) FILTER (score IS NOT NULL) AS best_seller
FROM offered GROUP BY product_id HAVING bool_or(in_stock) AND min(price) < 50
