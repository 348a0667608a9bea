SELECT product_id, brand, title FROM products
WHERE brand IN (SELECT unnest(follows) FROM accounts WHERE tier = 'pro' AND country = 'XA')
