WITH RECURSIVE parsed AS (
    SELECT DISTINCT seq_no, product_id, try_cast(payload AS JSON) AS p FROM bulk_actions
    WHERE op = 'update' AND product_id IS NOT NULL
), patches AS (
    SELECT *, json_type(p, '$.dims') = 'NULL' AS no_dims,
        row_number() OVER (PARTITION BY product_id ORDER BY seq_no) AS turn
    FROM parsed
    WHERE json_type(p) = 'OBJECT'
        AND coalesce(json_type(p, '$.dims'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(p, '$.title'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(p, '$.price'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        AND list_bool_and([
            coalesce(json_type(p, path), 'NULL') = 'NULL'
                OR json_type(p, path) IN ('BIGINT', 'UBIGINT') AND try_cast(p ->> path AS INT) IS NOT NULL
            FOR path IN ['$.stock', '$.dims.width', '$.dims.height']
        ])
), states(product_id, turn, document, changes) AS (
    SELECT product_id, 0::BIGINT,
        if(doc_version IS NULL, NULL,
        {title: title, price: price, stock: stock, width: dims.width, height: dims.height}),
        0::BIGINT
    FROM products FULL JOIN (SELECT DISTINCT product_id FROM patches) USING (product_id)
    UNION ALL
    SELECT s.product_id, a.turn, {
            title: if(json_exists(p, '$.title'), p ->> '$.title', document.title),
            price: if(json_exists(p, '$.price'), (p ->> '$.price')::DOUBLE, document.price),
            stock: if(json_exists(p, '$.stock'), (p ->> '$.stock')::INT, document.stock),
            width: if(no_dims OR json_exists(p, '$.dims.width'), (p ->> '$.dims.width')::INT, document.width),
            height: if(no_dims OR json_exists(p, '$.dims.height'), (p ->> '$.dims.height')::INT, document.height)
        } AS patched,
        changes + (patched IS DISTINCT FROM document)::INT
    FROM states AS s JOIN patches AS a ON a.product_id = s.product_id AND a.turn = s.turn + 1
)
SELECT product_id, coalesce(doc_version, 0) + changes AS doc_version, document.*, changes, turn - changes AS noops
FROM states LEFT JOIN products USING (product_id) QUALIFY turn = max(turn) OVER (PARTITION BY product_id)
