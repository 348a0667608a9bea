WITH hits AS (
    SELECT brand, product_id, popularity, row_number() OVER (ORDER BY popularity DESC NULLS LAST, product_id) AS place
    FROM products WHERE list_contains(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'), 'steel')
), grouped AS (
    SELECT *, min(place) OVER (PARTITION BY brand) AS best, count(*) OVER (PARTITION BY brand) AS group_hits,
        (row_number() OVER (PARTITION BY brand ORDER BY place))::INT AS inner_rank
    FROM hits
)
SELECT (dense_rank() OVER (ORDER BY best))::INT AS group_rank, inner_rank, brand, group_hits, product_id, popularity
FROM grouped WHERE inner_rank <= 3
