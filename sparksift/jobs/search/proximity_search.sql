WITH RECURSIVE asked AS (
    SELECT search_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM searches
    WHERE len(words) >= 3
), clauses AS (
    SELECT search_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS clause FROM asked
), tokens AS (
    SELECT product_id, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS pos
    FROM (SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products)
), fitting AS MATERIALIZED (
    SELECT search_id, size, clause, product_id, pos FROM clauses
    JOIN tokens ON regexp_replace(word, '^(.{3,})s$', '\1') = regexp_replace(term, '^(.{3,})s$', '\1')
    WHERE clause = size OR word = term
), placements(search_id, product_id, size, used) AS (
    SELECT search_id, product_id, size, [pos] FROM fitting WHERE clause = 1
    UNION ALL
    SELECT search_id, product_id, size, used || [pos] FROM placements JOIN fitting USING (search_id, product_id, size)
    WHERE clause = len(used) + 1 AND NOT list_contains(used, pos)
        AND greatest(list_max(used), pos) - least(list_min(used), pos) + 1 - size <= 12
), stretches AS (
    SELECT search_id, product_id, list_min(used) AS low, list_max(used) AS high,
        min(list_max(used) - list_min(used) + 1 - size)::INT AS gaps, bool_or(used = list_sort(used)) AS in_order
    FROM placements WHERE len(used) = size GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (
        FROM stretches AS inside WHERE inside.search_id = s.search_id AND inside.product_id = s.product_id
            AND inside.low >= s.low AND inside.high <= s.high AND inside.gaps < s.gaps
    ) AS is_tight
    FROM stretches AS s
)
SELECT search_id, product_id, min(gaps) AS min_gaps, min(gaps) FILTER (in_order) AS ordered_gaps,
    (count(*) FILTER (is_tight))::INT AS intervals, (min(low) FILTER (is_tight))::INT AS first_start
FROM judged GROUP BY search_id, product_id
