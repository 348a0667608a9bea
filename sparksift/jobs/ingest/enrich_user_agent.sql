WITH clients AS (
    SELECT agent, rule_id, if(rule_id IS NULL, 'Other', replacement) AS family,
        nullif(try(regexp_extract(agent, match_text, 1)), '') AS major
    FROM (SELECT DISTINCT agent FROM web_requests)
    LEFT JOIN (SELECT * FROM text_rules WHERE kind = 'agent') ON try(regexp_matches(agent, match_text))
    QUALIFY row_number() OVER (PARTITION BY agent ORDER BY rule_id) = 1
)
SELECT request_id, rule_id, family, major FROM (SELECT DISTINCT * FROM web_requests) LEFT JOIN clients USING (agent)
