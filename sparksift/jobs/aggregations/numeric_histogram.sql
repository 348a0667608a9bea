WITH buckets AS (
    SELECT (floor((offer.price - 5) / 25) * 25 + 5)::BIGINT AS bucket_key, count(DISTINCT product_id) AS docs,
        count(*) AS prices
    FROM (SELECT product_id, unnest(offers) AS offer FROM products) WHERE offer.price IS NOT NULL GROUP BY 1
), keys AS (
    SELECT unnest(generate_series(least(min(bucket_key), -20), greatest(max(bucket_key), 1480), 25)) AS bucket_key
    FROM buckets
)
SELECT bucket_key, coalesce(docs, 0) AS doc_count, coalesce(prices, 0) AS value_count
FROM keys LEFT JOIN buckets USING (bucket_key)
