WITH specs AS (
    SELECT *, coalesce(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')), []) AS words,
        len(words) AS n,
        try_cast(regexp_extract(min_match, '^(\d+)<', 1) AS INT) AS all_up_to,
        regexp_replace(min_match, '^\d+<', '') AS spec,
        try_cast(regexp_extract(spec, '^-?(\d+)%?$', 1) AS INT) AS k,
        if(spec LIKE '%\%' ESCAPE '\', n * k // 100, k) AS amount,
        least(greatest(CASE WHEN n <= all_up_to THEN n WHEN spec LIKE '-%' THEN n - amount ELSE amount END, 1), n) AS m
    FROM searches
), titles AS (
    SELECT product_id, department, price, tags, coalesce(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'), []) AS terms
    FROM products
)
SELECT product_id, search_id, len(list_intersect(words, terms))::INT AS matched_terms, m::INT AS required_terms
FROM titles AS p, specs AS s
WHERE matched_terms >= m AND (s.department IS NULL OR s.department = p.department)
    AND (max_price IS NULL OR price <= max_price) AND list_has_any(tags, banned_tags) IS NOT TRUE
