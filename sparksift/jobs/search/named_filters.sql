SELECT product_id, list_sort([name FOR name IN [
    'all',
    if(department = 'home', 'term', NULL),
    if(list_has_any(tags, ['eco', 'gift']), 'terms', NULL),
    if(required_matches IS NOT NULL
        AND len(list_intersect(['sale', 'new', 'eco', 'gift'], tags)) >= greatest(required_matches, 1), 'terms_set',
            NULL),
    if(list_bool_or([offer.price > 20 AND offer.price <= 25 FOR offer IN offers]), 'range', NULL),
    if(list_count(tags) > 0, 'exists', NULL),
    if(category LIKE '/kitchen/k%', 'prefix', NULL),
    if(brand LIKE '_a%o', 'wildcard', NULL),
    if(regexp_matches(title, '[A-Z]{2}-[0-9]{3,4}$'), 'regexp', NULL),
    if(price * stock > 10000, 'script', NULL),
    if(list_contains(tags, 'sale'), NULL, 'not_sale')
] IF name IS NOT NULL]) AS matched
FROM products
