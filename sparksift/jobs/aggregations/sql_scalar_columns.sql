SELECT product_id, concat(upper(left(department, 3)), '-', lower(right(brand, 2))) AS code,
    replace(title, ' ', '_') AS slug, length(category)::INT AS category_length, stock // 12 AS packs,
    stock % 12 AS loose,
    floor(abs(price - 50))::BIGINT AS price_gap, month(listed_at)::INT AS listed_month,
    hour(listed_at)::INT AS listed_hour, listed_at + INTERVAL 1 MONTH AS review_due,
    greatest(dims.width, dims.height) AS longest_side, if(brand <> '', brand, 'unknown') AS maker,
    CASE WHEN stock >= 10 THEN 'ok' WHEN stock > 0 THEN 'low' WHEN stock <= 0 THEN 'none' ELSE 'unknown' END
        AS availability
FROM products
