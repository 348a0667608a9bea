WITH offered AS (
    SELECT product_id, department, price AS own_price, offer.*,
        row_number() OVER (PARTITION BY product_id, offer.seller) = 1 AS is_first
    FROM (SELECT *, unnest(offers) AS offer FROM products) WHERE offer.seller IS NOT NULL
)
SELECT seller, count(*) AS offers, count(*) FILTER (in_stock) AS in_stock_offers, min(price) AS min_price,
    avg(price) AS avg_price, count(DISTINCT product_id) AS parent_docs, count(DISTINCT department) AS departments,
    avg(own_price) FILTER (is_first) AS parent_avg_price
FROM offered GROUP BY seller
