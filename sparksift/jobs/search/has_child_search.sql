WITH judged AS (
    SELECT review_id, product_id, list_contains(terms, 'perfect') AS praises,
        if(stars <= 2, nullif(len([term FOR term IN terms IF term IN ('broken', 'refund')]), 0), NULL) AS score
    FROM (SELECT *, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS terms FROM reviews)
    SEMI JOIN products USING (product_id)
)
SELECT product_id, count(score) AS children, sum(score)::BIGINT AS score_sum, max(score)::INT AS score_max,
    avg(score) AS score_avg, (list(review_id ORDER BY score DESC, review_id) FILTER (score > 0))[:3] AS inner_hits
FROM judged GROUP BY product_id HAVING children > 0 AND NOT bool_or(praises)
