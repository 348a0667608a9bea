WITH RECURSIVE nodes(line_id, path, value) AS (
    SELECT DISTINCT line_id, NULL::VARCHAR, try_cast(message AS JSON) FROM log_lines
    WHERE dataset = 'audit' AND json_type(try_cast(message AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT line_id, if(json_type(nodes.value) = 'OBJECT', concat_ws('.', nodes.path, child.key), nodes.path),
        child.value
    FROM nodes, json_each(nodes.value) AS child WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY')
), leaves AS (
    SELECT line_id, path, CASE json_type(value)
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'float'
        WHEN 'VARCHAR' THEN if(
            strftime(try_strptime(value ->> '$', '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = (value ->> '$'),
            'date', 'text'
        ) END AS field_type
    FROM nodes
)
SELECT path, field_type, count(DISTINCT line_id) AS docs, count(*) AS value_count, min(line_id) AS first_line_id,
    row_number() OVER (PARTITION BY path ORDER BY min(line_id), field_type) = 1 AS is_mapped
FROM leaves WHERE field_type IS NOT NULL GROUP BY path, field_type
