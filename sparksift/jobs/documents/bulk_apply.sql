WITH RECURSIVE actions AS (
    SELECT *, coalesce(
        op IN ('index', 'create', 'update', 'delete')
        AND (op = 'delete' OR json_type(try_cast(payload AS JSON)) = 'OBJECT')
        AND (op IN ('index', 'create') OR product_id IS NOT NULL), false) AS is_valid,
        coalesce(product_id::VARCHAR, 'new ' || seq_no) AS document
    FROM (SELECT DISTINCT * FROM bulk_actions)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY document ORDER BY seq_no) AS turn FROM actions WHERE is_valid
), states(document, turn, seq_no, result, live, version) AS (
    SELECT document, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, doc_version IS NOT NULL, coalesce(doc_version, 0)
    FROM numbered LEFT JOIN products USING (product_id) WHERE turn = 1
    UNION ALL
    SELECT a.document, a.turn, a.seq_no, CASE
            WHEN op = 'create' AND live OR if_version IS NOT NULL
                AND NOT (live AND version = if_version) THEN 'conflict'
            WHEN op IN ('update', 'delete') AND NOT live THEN 'not_found'
            WHEN op = 'delete' THEN 'deleted' WHEN live THEN 'updated' ELSE 'created' END AS outcome,
        outcome = 'created' OR live AND outcome <> 'deleted',
        version + (outcome NOT IN ('conflict', 'not_found'))::INT
    FROM states AS s JOIN numbered AS a ON a.document = s.document AND a.turn = s.turn + 1
)
SELECT seq_no, product_id, coalesce(result, 'invalid') AS result,
    if(result IN ('created', 'updated', 'deleted'), version, NULL) AS doc_version
FROM actions LEFT JOIN states USING (seq_no)
