WITH terms AS (
    SELECT product_id, title, array_to_string([
        if(regexp_full_match(strip_accents(letter), '[a-z]'), strip_accents(letter), replace(letter, 'ß', 'ss'))
        FOR letter IN regexp_extract_all(token, '.')
    ], '') AS term
    FROM (SELECT product_id, title, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS token FROM products)
)
SELECT fingerprint, count(*) AS doc_count, count(DISTINCT title) AS spellings, min(product_id) AS first_product_id
FROM (SELECT product_id, title, string_agg(DISTINCT term, ' ' ORDER BY term) AS fingerprint FROM terms GROUP BY 1, 2)
GROUP BY fingerprint HAVING count(*) >= 2
