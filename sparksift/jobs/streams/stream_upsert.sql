WITH versions AS (
    SELECT product_id, doc_version, NULL AS seq_no, title, 'index' AS op FROM products
    UNION ALL
    SELECT product_id, ext_version, seq_no,
        if(json_type(try_cast(payload AS JSON), '$.title') = 'VARCHAR', payload ->> '$.title', NULL), op
    FROM bulk_actions WHERE op IN ('index', 'delete') AND product_id IS NOT NULL AND ext_version >= 0
)
SELECT product_id, doc_version, seq_no, title FROM versions
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY doc_version DESC, seq_no NULLS FIRST) = 1 AND op = 'index'
