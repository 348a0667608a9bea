WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
), matches AS (
    SELECT search_id, product_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS relevance
    FROM (SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
        FROM searches WHERE embedding IS NOT NULL)
    JOIN postings USING (term) GROUP BY search_id, product_id
), paired AS (
    SELECT matches.*, greatest(popularity, 0) AS fame, s.embedding::DOUBLE[] AS a, p.embedding::DOUBLE[] AS b
    FROM matches JOIN searches AS s USING (search_id) JOIN products AS p USING (product_id)
    WHERE (s.department IS NULL OR s.department = p.department) AND (max_price IS NULL OR price <= max_price)
), scored AS (
    SELECT *, CASE WHEN [len(a), list_count(a), len(b), list_count(b)] = [16, 16, 16, 16] THEN
            list_sum([a[i] * b[i] FOR i IN range(1, 17)])
            / nullif(sqrt(list_sum([x * x FOR x IN a]) * list_sum([x * x FOR x IN b])), 0) END AS cosine,
        relevance * (1 + coalesce(cosine, 0)) + fame / (fame + 10) AS score
    FROM paired
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id))::INT AS rank,
    product_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM scored WHERE round(score, 6) >= 2 QUALIFY rank <= 10
