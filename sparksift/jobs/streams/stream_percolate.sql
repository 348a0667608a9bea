SELECT review_id, search_id, product_id, len([term FOR term IN terms IF list_contains(words, term)])::INT AS occurrences
FROM (SELECT review_id, product_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS terms FROM reviews
    WHERE stars <= 2),
    (SELECT search_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM searches)
WHERE len(words) > 0 AND list_has_all(terms, words)
