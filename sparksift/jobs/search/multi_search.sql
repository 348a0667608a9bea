WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
), words AS (
    SELECT DISTINCT search_id, department AS only_department, max_price,
        unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
    FROM searches
), hits AS (
    SELECT search_id, product_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM words JOIN postings USING (term) JOIN products USING (product_id)
    WHERE (only_department IS NULL OR department = only_department) AND (max_price IS NULL OR price <= max_price)
    GROUP BY search_id, product_id
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id))::INT AS rank,
    product_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM hits QUALIFY rank <= 10
