WITH held AS (
    SELECT DISTINCT product_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) AS term FROM products
), stops AS (
    SELECT match_text AS term FROM text_rules WHERE kind = 'stop'
), words AS (
    SELECT search_id, term AS word, count(*) OVER (PARTITION BY search_id) AS n
    FROM (SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
        FROM searches)
    ANTI JOIN stops USING (term)
), meanings AS (
    SELECT word, word AS term FROM words
    UNION SELECT match_text, replacement FROM text_rules WHERE kind = 'synonym' AND NOT contains(replacement, ' ')
), stems AS (
    SELECT term, coalesce(left(term, length(term) - length(match_text)) || coalesce(replacement, ''), term) AS stem
    FROM (SELECT term FROM held UNION SELECT term FROM meanings)
    LEFT JOIN text_rules ON kind = 'suffix' AND ends_with(term, match_text) AND length(term) - length(match_text) >= 3
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY length(match_text) DESC, rule_id) = 1
), matches AS (
    SELECT search_id, product_id, count(DISTINCT word) FILTER (word = term) = n AS is_plain
    FROM (SELECT search_id, n, word, stem FROM words JOIN meanings USING (word) JOIN stems USING (term))
    JOIN (SELECT * FROM held ANTI JOIN stops USING (term) JOIN stems USING (term)) USING (stem)
    GROUP BY search_id, product_id, n HAVING count(DISTINCT word) = n
)
SELECT search_id, count(*) FILTER (is_plain) AS plain_hits, count(product_id) AS hits,
    min(product_id) FILTER (NOT is_plain) AS first_gained_id
FROM (SELECT DISTINCT search_id FROM words) LEFT JOIN matches USING (search_id) GROUP BY search_id
