WITH asked AS (
    SELECT search_id, topic.dim AS dim, sum(topic.weight::DOUBLE) AS x
    FROM (SELECT search_id, unnest(topics) AS topic FROM searches) WHERE topic.dim IS NOT NULL GROUP BY 1,
        2 HAVING x <> 0
), stored AS (
    SELECT product_id, topic.dim AS dim, sum(topic.weight::DOUBLE) AS y
    FROM (SELECT product_id, unnest(topics) AS topic FROM products) WHERE topic.dim IS NOT NULL GROUP BY 1,
        2 HAVING y <> 0
), candidates AS (
    SELECT DISTINCT search_id, product_id FROM asked JOIN stored USING (dim)
), aligned AS (
    SELECT search_id, product_id, coalesce(x, 0) AS x, coalesce(y, 0) AS y
    FROM (FROM candidates JOIN asked USING (search_id))
    FULL JOIN (FROM candidates JOIN stored USING (product_id)) USING (search_id, product_id, dim)
), pairs AS (
    SELECT search_id, product_id, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS cosine, sum(x * y) AS dot,
        sum(abs(x - y)) AS l1, sqrt(sum((x - y) ^ 2)) AS l2
    FROM aligned GROUP BY search_id, product_id
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(cosine, 6) DESC, product_id))::INT AS rank,
    product_id, cosine, dot, l1, l2
FROM pairs QUALIFY rank <= 10
