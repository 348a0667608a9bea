WITH shares AS (
    SELECT department, count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
    FROM (SELECT department, unnest(regexp_extract_all(title, '(?s).')) AS letter FROM products)
    GROUP BY department, letter
), lengths AS (
    SELECT department, count(title) AS value_count, min(length(title))::INT AS min_length,
        max(length(title))::INT AS max_length, avg(length(title)) AS avg_length
    FROM products GROUP BY department
)
SELECT lengths.*, count(share)::INT AS distinct_chars, coalesce(sum(-share * log2(share)), 0) AS entropy
FROM lengths LEFT JOIN shares ON lengths.department IS NOT DISTINCT FROM shares.department GROUP BY ALL
