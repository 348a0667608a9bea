WITH texts AS (
    SELECT field, product_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms,
        count(*) FILTER (len(terms) > 0) OVER (PARTITION BY field) AS field_docs
    FROM (SELECT product_id, unnest(['title', 'description']) AS field, unnest([title, description]) AS text
        FROM products)
), tokens AS (
    SELECT field, product_id, field_docs, len(terms)::INT AS dl, unnest(terms) AS term,
        (generate_subscripts(terms, 1) - 1)::INT AS pos
    FROM texts
)
SELECT field, term, product_id, count(*)::INT AS tf, list(pos ORDER BY pos) AS positions, dl,
    count(*) OVER same_term AS df, (sum(count(*)) OVER same_term)::BIGINT AS ttf, field_docs
FROM tokens GROUP BY field, term, product_id, dl, field_docs WINDOW same_term AS (PARTITION BY field, term)
