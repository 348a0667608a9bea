WITH asked AS (
    SELECT search_id, unnest(embedding)::DOUBLE AS x, unnest(range(16)) AS dim FROM searches
    WHERE len(embedding) = 16 AND list_count(embedding) = 16
), stored AS (
    SELECT product_id, unnest(embedding)::DOUBLE AS y, unnest(range(16)) AS dim FROM products
    WHERE len(embedding) = 16 AND list_count(embedding) = 16
), pairs AS (
    SELECT search_id, product_id, sum(x * y) AS dot, dot / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS cosine,
        sum(abs(x - y)) AS l1, sqrt(sum((x - y) ^ 2)) AS l2
    FROM asked JOIN stored USING (dim) GROUP BY search_id, product_id
)
SELECT search_id, metric, (row_number() OVER (
        PARTITION BY search_id, metric ORDER BY round(score, 6) * if(metric IN ('l1', 'l2'), 1, -1), product_id
    ))::INT AS rank, product_id, score
FROM (UNPIVOT pairs ON cosine, dot, l1, l2 INTO NAME metric VALUE score) QUALIFY rank <= 10
