WITH pieces AS (
    SELECT product_id, piece, (sum(length(piece)) OVER (PARTITION BY product_id ORDER BY i))::INT AS ends
    FROM (
        SELECT product_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS i
        FROM (SELECT product_id, regexp_extract_all(title, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS cut FROM products)
    )
), tokens AS (
    SELECT *, lower(piece) AS term, (row_number() OVER (PARTITION BY product_id ORDER BY ends) - 1)::INT AS pos
    FROM pieces WHERE regexp_matches(piece, '[\p{L}\p{N}]')
)
SELECT product_id, term, count(*)::INT AS tf, list(pos ORDER BY pos) AS positions,
    list((ends - length(piece))::INT ORDER BY pos) AS start_offsets, list(ends ORDER BY pos) AS end_offsets,
    count(*) OVER (PARTITION BY term) AS df, (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS ttf
FROM tokens GROUP BY product_id, term
