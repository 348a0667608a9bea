WITH rules AS (
    SELECT regexp_extract_all(lower(match_text), '[\p{L}\p{N}]+') AS phrase, replacement FROM text_rules
    WHERE kind = 'synonym' AND replacement IS NOT NULL
), texts AS (
    SELECT product_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS terms FROM products
)
SELECT DISTINCT product_id, (i - 1)::INT AS pos, len(phrase)::INT AS pos_length, replacement AS synonym,
    array_to_string(phrase, ' ') AS original
FROM (SELECT *, generate_subscripts(terms, 1) AS i FROM texts) JOIN rules ON terms[i] = phrase[1]
WHERE terms[i:i + len(phrase) - 1] = phrase
