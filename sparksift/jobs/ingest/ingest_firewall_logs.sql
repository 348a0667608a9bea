WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract_all(message, '[^ ]+') AS pieces FROM log_lines WHERE dataset = 'firewall'
), fields AS (
    SELECT *, [p[5:] FOR p IN pieces IF p ^@ 'src='][1] AS src,
        lower([p[9:] FOR p IN pieces IF p ^@ 'verdict='][1]) AS verdict,
        lower([p[6:] FOR p IN pieces IF p ^@ 'size='][1]) AS size,
        rtrim([p[7:] FOR p IN pieces IF p ^@ 'ports='][1], ',') AS port_list,
        [p[5:] FOR p IN pieces IF p ^@ 'tag='] || ['firewall'] AS tags
    FROM lines
), typed AS (
    SELECT *, if(port_list = '', [], string_split(port_list, ',')) AS port_texts,
        try(regexp_extract(size, '^\d+')::BIGINT * (1::BIGINT << (
            10 * list_position(['b', 'kb', 'mb', 'gb', 'tb', 'pb'], regexp_replace(size, '^\d+', '')) - 10
        ))) AS size_bytes
    FROM fields
), checked AS (
    SELECT *, CASE WHEN NOT coalesce(list_bool_and([contains(p, '=') FOR p IN pieces]), false) THEN 'bad_pairs'
        WHEN size IS NOT NULL AND size_bytes IS NULL THEN 'bad_size'
        WHEN NOT list_bool_and([regexp_full_match(p, '\d{1,5}') FOR p IN port_texts]) THEN 'bad_port' END AS error
    FROM typed
)
SELECT line_id, error, src, verdict, size_bytes, list_sort(port_texts::INT[]) AS ports, tags FROM checked
    WHERE error IS NULL
UNION ALL BY NAME SELECT line_id, error FROM checked WHERE error IS NOT NULL
