WITH typed AS (
    SELECT search_id, trim(regexp_replace(lower(query_text), '[\s\v]+', ' ', 'g'), ' ') AS prefix FROM searches
), offers AS (
    SELECT product_id, trim(regexp_replace(lower(title), '[\s\v]+', ' ', 'g'), ' ') AS suggestion,
        coalesce(popularity, 0) AS weight, unnest(ship_area) AS place
    FROM products
), apart AS (
    SELECT search_id, zone_id, product_id, suggestion, weight,
        abs(least(floor(place.lon / 1.40625), 127) - least(floor(center.lon / 1.40625), 127)) AS across,
        abs(least(floor(place.lat / 1.40625), 63) - least(floor(center.lat / 1.40625), 63)) AS up
    FROM typed JOIN offers ON prefix != '' AND starts_with(suggestion, prefix), zones
    WHERE kind = 'circle' AND place.lat + place.lon + center.lat + center.lon IS NOT NULL
), scored AS (
    SELECT search_id, zone_id, product_id, suggestion, weight * max(if(across + up = 0, 2, 1)) AS score
    FROM apart WHERE across IN (0, 1, 255) AND up <= 1 GROUP BY search_id, zone_id, product_id, suggestion, weight
)
SELECT search_id, zone_id,
    (row_number() OVER (PARTITION BY search_id, zone_id ORDER BY score DESC, product_id))::INT AS rank,
    product_id, suggestion, score
FROM scored QUALIFY rank <= 5
