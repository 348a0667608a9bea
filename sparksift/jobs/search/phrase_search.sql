WITH RECURSIVE phrases AS (
    SELECT search_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM searches
        WHERE len(words) >= 2
), tokens AS (
    SELECT product_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos
    FROM (SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products)
), placements(search_id, words, product_id, used, low, high) AS (
    SELECT search_id, words, product_id, [pos], pos, pos FROM phrases JOIN tokens ON term = words[1]
    UNION ALL
    SELECT search_id, words, p.product_id, used || [pos], least(low, pos - len(used)), greatest(high, pos - len(used))
    FROM placements AS p JOIN tokens AS t ON t.product_id = p.product_id AND term = words[len(used) + 1]
    WHERE pos - len(used) BETWEEN high - 2 AND low + 2 AND NOT list_contains(used, pos)
)
SELECT search_id, product_id, min(high - low)::INT AS min_slop, (count(*) FILTER (high = low))::INT AS exact_count
FROM placements WHERE len(used) = len(words) GROUP BY search_id, product_id
