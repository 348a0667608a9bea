WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY popularity DESC NULLS LAST, product_id) AS in_brand
    FROM products WHERE list_contains(tags, 'sale')
), samples AS (
    SELECT * FROM hits, (VALUES ('plain'), ('diversified')) AS samplers(sampler) WHERE sampler = 'plain'
        OR in_brand <= 2
    QUALIFY row_number() OVER (PARTITION BY sampler ORDER BY popularity DESC NULLS LAST, product_id) <= 100
)
SELECT sampler, department, count(*) AS doc_count, count(DISTINCT brand) AS brands, avg(price) AS avg_price
FROM samples GROUP BY ALL
