WITH hits AS (
    SELECT product_id, list_position([7, -1, 3, 12], product_id) AS pin, pin IS NOT NULL AS pinned,
        if(pinned, NULL, if(list_contains(tags, 'clearance'), 0.5, 1) * (
            1 + if(popularity > 0, popularity / (popularity + middle), 0)
            + coalesce(30 / (30 + abs(epoch(listed_at) - epoch(TIMESTAMP '2024-04-08')) / 86400), 0)
        )) AS score
    FROM products, (SELECT geomean(popularity) AS middle FROM products WHERE popularity > 0)
    WHERE pinned OR department = 'kitchen'
)
SELECT (row_number() OVER (ORDER BY pin NULLS LAST, round(score, 6) DESC, product_id))::INT AS rank, product_id, pinned,
    score
FROM hits QUALIFY rank <= 100
