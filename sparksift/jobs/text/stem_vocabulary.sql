WITH held AS (
    SELECT DISTINCT product_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) AS term FROM products
), stems AS (
    SELECT term, CASE kind WHEN 'override' THEN coalesce(replacement, '')
            WHEN 'suffix' THEN concat(left(term, length(term) - length(match_text)), replacement) ELSE term END AS stem,
        coalesce(kind, 'none') AS reason, df
    FROM (SELECT term, count(*) AS df FROM held GROUP BY term)
    LEFT JOIN text_rules ON kind IN ('override', 'protected') AND term = match_text
        OR kind = 'suffix' AND ends_with(term, match_text) AND length(term) - length(match_text) >= 3
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY kind, length(match_text) DESC, rule_id) = 1
)
SELECT * FROM stems
JOIN (SELECT stem, count(DISTINCT product_id) AS stem_df FROM held JOIN stems USING (term) GROUP BY stem) USING (stem)
