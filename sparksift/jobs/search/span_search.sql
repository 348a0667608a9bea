WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
), found AS (
    SELECT product_id, head, head + min(reach) AS tail, terms
    FROM texts, unnest(generate_series(1, len(terms))) AS heads(head), (VALUES (1), (2), (3)) AS reaches(reach)
    WHERE terms[head] IN ('easy', 'simple') AND terms[head + reach] LIKE 'clean%' GROUP BY product_id, head, terms
)
SELECT product_id, count(*)::INT AS spans, (count(*) FILTER (kept))::INT AS kept_spans,
    (count(*) FILTER (kept AND tail <= 20))::INT AS early_spans, (min(head - 1) FILTER (kept))::INT AS first_start
FROM (SELECT *, NOT list_contains(terms[greatest(head - 2, 1):tail + 1], 'not') AS kept FROM found) GROUP BY product_id
