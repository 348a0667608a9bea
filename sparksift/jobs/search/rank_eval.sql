WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT product_id, term, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM texts), corpus
    GROUP BY product_id, term, dl, n, avgdl
), scores AS (
    SELECT search_id, product_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
        FROM searches)
    JOIN postings USING (term) GROUP BY search_id, product_id
), grades AS (
    SELECT search_id, product_id, least(greatest(max(grade), 0), 3) AS grade FROM ratings GROUP BY search_id, product_id
), best AS (
    SELECT *, 2 ^ coalesce(grade, 0) - 1 AS gain, row_number() OVER ranking AS rank,
        coalesce(product(1 - gain / 8) OVER (ranking ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 1) AS reached
    FROM scores LEFT JOIN grades USING (search_id, product_id)
    WINDOW ranking AS (PARTITION BY search_id ORDER BY round(score, 6) DESC, product_id) QUALIFY rank <= 10
), ideals AS (
    SELECT search_id, list_sum([(2 ^ g - 1) / log2(i + 1) FOR g, i IN top_grades]) AS ideal
    FROM (SELECT search_id, max(grade, 10) AS top_grades FROM grades GROUP BY search_id)
)
SELECT search_id, count(rank)::INT AS hits, (count(rank) - count(grade))::INT AS unrated,
    coalesce(count(*) FILTER (grade >= 1) / nullif(hits, 0), 0) AS precision_at_k,
    coalesce(1 / min(rank) FILTER (grade >= 1), 0) AS reciprocal_rank, coalesce(sum(gain / log2(rank + 1)), 0) AS dcg,
    coalesce(dcg / nullif(ideal, 0), 0) AS ndcg, coalesce(sum(gain / 8 / rank * reached), 0) AS err
FROM searches LEFT JOIN best USING (search_id) LEFT JOIN ideals USING (search_id) GROUP BY search_id, ideal
