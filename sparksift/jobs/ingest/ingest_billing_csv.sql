WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract(concat(message, ',,,,,'), '^(("([^"]|"")*"|[^",][^,]*|),){5}') AS five
    FROM log_lines WHERE dataset = 'billing'
), fields AS (
    SELECT *, [
        nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(five, '("([^"]|"")*"|[^",][^,]*|),', 1)
    ] AS f
    FROM lines
), checked AS (
    SELECT *, CASE WHEN five = '' THEN 'bad_csv'
        WHEN NOT regexp_full_match(f[3], '-?\d+(\.\d+)?') OR NOT regexp_full_match(f[4], '-?\d+')
            OR f[4] IS NOT NULL AND try_cast(f[4] AS INT) IS NULL OR lower(f[5]) NOT IN ('true', 'false')
        THEN 'bad_value' END AS error
    FROM fields
)
SELECT line_id, error, f[1] AS invoice, f[2] AS payer, f[3]::DOUBLE AS amount, f[4]::INT AS units, f[5]::BOOLEAN AS paid
FROM checked WHERE error IS NULL
UNION ALL BY NAME SELECT line_id, error FROM checked WHERE error IS NOT NULL
