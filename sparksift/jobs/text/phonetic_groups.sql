WITH surnames AS (
    SELECT upper(regexp_replace(regexp_extract(full_name, '([^ ]+) *$', 1), '[^A-Za-z]', '', 'g')) AS surname,
        count(*) AS n
    FROM accounts WHERE surname <> '' GROUP BY surname
), sounds AS (
    SELECT *, string_split(translate(
        surname[1] || regexp_replace(surname[2:], '[HW]', '', 'g'), 'BFPVCGJKQSXZDTLMNRAEIOUYHW',
        '11112222222233455600000000'
    ), '') AS digits
    FROM surnames
)
SELECT rpad(concat(surname[1], array_to_string([
        digits[i] FOR i IN generate_series(2, len(digits)) IF digits[i] NOT IN ('0', digits[i - 1])
    ], '')), 4, '0') AS code,
    sum(n)::BIGINT AS doc_count, count(*) AS spellings, first(surname ORDER BY n DESC, surname) AS top_spelling
FROM sounds GROUP BY 1
