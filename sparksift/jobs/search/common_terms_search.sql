WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
)
SELECT product_id, (count(*) FILTER (10 * df <= n))::INT AS rare_terms,
    (count(*) FILTER (10 * df > n))::INT AS frequent_terms,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
FROM postings WHERE term IN ('the', 'granite', 'bucket', 'with', 'a', 'frame')
GROUP BY product_id HAVING rare_terms > 0 OR frequent_terms = 6
