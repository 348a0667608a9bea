WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
)
SELECT product_id, ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS text_score,
    if(price IS NULL, 1, 0.5 ^ ((greatest(0, abs(price - 50) - 10) / 100) ^ 2)) AS price_decay,
    coalesce(0.5 ^ (abs(epoch(listed_at) - epoch(TIMESTAMP '2024-04-08')) / 86400 / 90), 1) AS age_decay,
    if(dims.width IS NULL, 1, greatest(0, 1 - 0.5 * abs(dims.width - 60) / 60)) AS width_decay,
    text_score * price_decay * age_decay * width_decay * if(list_contains(tags, 'sale'), 2, 1)
        * log10(2 + greatest(popularity, 0)) * if(stock = 0, 0.5, 1) AS score
FROM postings JOIN products USING (product_id) WHERE term = 'lamp' AND round(score, 6) >= 0.05
