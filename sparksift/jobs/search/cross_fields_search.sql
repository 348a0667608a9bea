WITH fields AS (
    SELECT product_id, unnest(['title', 'brand', 'description']) AS field, unnest([2, 1, 1]) AS boost,
        regexp_extract_all(lower(unnest([title, brand, description])), '[\p{L}\p{N}]+') AS terms
    FROM products
), texts AS (
    SELECT *, len(terms) AS dl, avg(len(terms)) OVER (PARTITION BY field) AS avgdl FROM fields WHERE len(terms) > 0
), postings AS (
    SELECT product_id, field, boost, dl, avgdl, term, count(*) AS tf, count(*) OVER (PARTITION BY field, term) AS own_df
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM texts) GROUP BY product_id, field, boost, dl, avgdl, term
), best AS (
    SELECT product_id, term,
        max(boost * ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT *, max(own_df) OVER (PARTITION BY term) AS df FROM postings),
        (SELECT count(DISTINCT product_id) AS n FROM texts)
    GROUP BY product_id, term
), asked AS (
    SELECT search_id, list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS words FROM searches
), hits AS (
    SELECT search_id, product_id, sum(score) AS score
    FROM (SELECT search_id, len(words) AS needed, unnest(words) AS term FROM asked) JOIN best USING (term)
    GROUP BY search_id, product_id, needed HAVING count(*) = needed
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id))::INT AS rank,
    product_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM hits QUALIFY rank <= 10
