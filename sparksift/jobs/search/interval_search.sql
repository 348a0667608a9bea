WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
), found AS (
    SELECT product_id, terms, head, lead(head) OVER (PARTITION BY product_id ORDER BY head) AS tail
    FROM texts, unnest(generate_series(1, len(terms))) AS heads(head) WHERE terms[head] IN ('steel', 'frame', 'cover')
    QUALIFY tail - head <= 5 AND (terms[head] = 'steel') <> (terms[tail] = 'steel')
)
SELECT product_id, count(*)::INT AS intervals, (count(*) FILTER (terms[head] = 'steel'))::INT AS ordered_count,
    min(tail - head - 1)::INT AS min_gaps,
    (count(*) FILTER (list_contains(terms[head:tail], 'oak')))::INT AS containing_oak,
    sum(contains(' ' || array_to_string(terms[greatest(head - 1, 1):tail + 1], ' ') || ' ',
    ' stainless steel ')::INT)::INT
        AS overlapping_stainless,
    sum(len([term FOR term IN terms[head:tail] IF term LIKE 'handl%']))::INT AS handles_within
FROM found GROUP BY product_id
