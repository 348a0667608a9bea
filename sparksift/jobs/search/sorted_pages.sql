WITH valued AS (
    SELECT product_id, unnest(['min', 'max', 'sum', 'avg', 'median']) AS sort_mode,
        round(unnest([list_min(p), list_max(p), list_sum(p), list_avg(p), list_median(p)]), 6) AS sort_value
    FROM (SELECT product_id, [offer.price FOR offer IN offers IF offer.in_stock] AS p FROM products)
)
SELECT sort_mode, (row_number() OVER (
        PARTITION BY sort_mode
        ORDER BY (sort_value IS NULL) <> (sort_mode = 'median'),
            if(sort_mode IN ('min', 'median'), sort_value, -sort_value), product_id
    ))::INT AS rank, (rank + 9) // 10 AS page, product_id, sort_value
FROM valued QUALIFY rank <= 30
