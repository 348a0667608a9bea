WITH titles AS (
    SELECT product_id, popularity, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), typed AS (
    SELECT search_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM searches WHERE len(words) > 0
), held AS (
    SELECT DISTINCT *, unnest(terms) AS term FROM titles
), candidates AS (
    SELECT *, dense_rank() OVER (PARTITION BY search_id ORDER BY term) AS expansion
    FROM typed JOIN held ON starts_with(term, words[-1])
), matches AS (
    SELECT search_id, 'bool_prefix' AS match_type, product_id, popularity FROM candidates
    WHERE list_has_all(terms, array_pop_back(words))
    UNION
    SELECT search_id, 'phrase_prefix', product_id, popularity FROM candidates
    WHERE expansion <= 50 AND contains(
        ' ' || array_to_string(terms, ' ') || ' ', ' ' || array_to_string(array_pop_back(words) || [term], ' ') || ' ')
)
SELECT search_id, match_type, count(product_id) AS hits,
    first(product_id ORDER BY popularity DESC NULLS LAST, product_id) AS top_product_id
FROM (SELECT search_id, unnest(['phrase_prefix', 'bool_prefix']) AS match_type FROM typed)
LEFT JOIN matches USING (search_id, match_type) GROUP BY search_id, match_type
