WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
), matches AS (
    SELECT product_id, department,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM postings JOIN products USING (product_id)
    WHERE term IN ('steel', 'lamp', 'frame', 'light') AND price BETWEEN 10 AND 200
        AND list_contains(tags, 'clearance') IS NOT TRUE
    GROUP BY product_id, department HAVING bool_or(term = 'steel') AND count(*) > 1
)
SELECT 'hit' AS section, (row_number() OVER (ORDER BY round(score, 6) DESC, product_id))::INT AS rank, department,
    count(*) OVER () AS doc_count, product_id, score
FROM matches WHERE department = 'home' QUALIFY rank <= 10
UNION ALL
SELECT 'facet', (row_number() OVER (ORDER BY count(*) DESC, department))::INT, department, count(*), NULL, NULL
FROM matches WHERE department IS NOT NULL GROUP BY department
