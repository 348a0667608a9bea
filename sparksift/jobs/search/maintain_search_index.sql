WITH versions AS (
    SELECT product_id, NULL AS seq_no, title FROM products
    UNION ALL
    SELECT product_id, seq_no,
        if(op = 'index' AND json_type(try_cast(payload AS JSON), '$.title') = 'VARCHAR', payload ->> '$.title', NULL)
    FROM bulk_actions WHERE op IN ('index', 'delete') AND product_id IS NOT NULL
), latest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq_no DESC NULLS LAST) = 1
)
SELECT term, count(DISTINCT product_id) AS df, count(*) AS ttf, min(product_id) AS first_product_id
FROM (SELECT product_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM latest) GROUP BY term
