WITH actions AS (
    SELECT *, greatest(doc_version, max(ext_version) OVER earlier) AS highest
    FROM (SELECT DISTINCT * FROM bulk_actions) LEFT JOIN products USING (product_id)
    WHERE op IN ('index', 'delete') AND product_id IS NOT NULL AND ext_version >= 0
    WINDOW earlier AS (PARTITION BY product_id ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, highest IS NULL OR ext_version >= highest + rise AS passes
    FROM actions, (VALUES ('external', 1), ('external_gte', 0)) AS types(version_type, rise)
)
SELECT version_type, product_id,
    coalesce(arg_max(ext_version, seq_no) FILTER (passes), max(doc_version)) AS doc_version,
    count(*) FILTER (passes) AS accepted, count(*) FILTER (NOT passes) AS conflicts,
    max(seq_no) FILTER (passes) AS winning_seq_no, arg_max(op, seq_no) FILTER (passes) IS DISTINCT
        FROM 'delete' AS is_live
FROM judged GROUP BY version_type, product_id
