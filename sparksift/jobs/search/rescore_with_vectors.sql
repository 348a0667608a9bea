WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
), hits AS (
    SELECT search_id, product_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS text_score,
        (row_number() OVER (PARTITION BY search_id ORDER BY round(text_score, 6) DESC, product_id))::INT AS text_rank
    FROM (SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
        FROM searches)
    JOIN postings USING (term) GROUP BY search_id, product_id
), rescored AS (
    SELECT hits.*, s.embedding::DOUBLE[] AS a, p.embedding::DOUBLE[] AS b, 0.7 * text_score + if(
        text_rank <= 20 AND [len(a), list_count(a), len(b), list_count(b)] = [16, 16, 16, 16]
            AND list_distinct(a) <> [0] AND list_distinct(b) <> [0],
        1.2 * (1 + list_cosine_similarity(a, b)), 0) AS score
    FROM hits JOIN searches AS s USING (search_id) JOIN products AS p USING (product_id)
    WHERE text_rank <= 30 AND s.embedding IS NOT NULL
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id))::INT AS rank,
    product_id, text_rank, text_score, score
FROM rescored
