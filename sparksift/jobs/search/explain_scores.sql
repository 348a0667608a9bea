WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
)
SELECT product_id, term, tf::INT AS tf, dl::INT AS dl, df, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
    idf * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS bm25,
    idf * tf / (tf + 2 * (0.7 + 0.3 * dl / avgdl)) AS bm25_tuned,
    sqrt(tf) * (1 + ln((n + 1) / (df + 1))) / sqrt(dl) AS tfidf,
    sum(bm25) OVER (PARTITION BY product_id) AS doc_bm25, (count(*) OVER (PARTITION BY product_id))::INT AS doc_boolean
FROM postings WHERE term IN ('copper', 'kettle')
