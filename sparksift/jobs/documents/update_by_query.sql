SELECT product_id,
    if(list_contains(tags, 'clearance') AND department IS DISTINCT FROM 'audio',
        if(price IS NULL, 'noop', 'updated'), 'unmatched') AS result,
    doc_version + (result = 'updated')::INT AS doc_version,
    if(result = 'updated', price * 0.8, price) AS price,
    if(result = 'updated' AND NOT list_contains(tags, 'reduced'), list_append(tags, 'reduced'), tags) AS tags
FROM products
