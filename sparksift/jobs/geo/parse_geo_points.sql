WITH notations(notation, form, lat_at) AS (
    VALUES ('lat_lon', '# *, *#()', 1), ('array', '\[ *# *, *#() *\]', 2), ('wkt', '(?i)point *\( *# +#(?: +#)? *\)', 2)
), patterns AS (
    SELECT *, '^' || replace(form, '#', '(-?[0-9]+(?:\.[0-9]+)?)') || '$' AS pattern FROM notations
), parsed AS (
    SELECT account_id, notation, regexp_extract(trim(home, ' '), pattern, 1) AS first,
        regexp_extract(trim(home, ' '), pattern, 2) AS second, regexp_extract(trim(home, ' '), pattern, 3) AS third,
        if(lat_at = 1, first, second) AS y, if(lat_at = 1, second, first) AS x,
        CASE WHEN home IS NULL THEN 'missing' WHEN notation IS NULL THEN 'malformed'
            WHEN abs(y::DOUBLE) > 90 OR abs(x::DOUBLE) > 180 THEN 'out_of_range' ELSE 'ok' END AS state
    FROM accounts LEFT JOIN patterns ON regexp_matches(trim(home, ' '), pattern)
)
SELECT account_id, state, notation, if(state = 'ok', y::DOUBLE, NULL) AS lat, if(state = 'ok', x::DOUBLE, NULL) AS lon,
    if(state = 'ok', try_cast(third AS DOUBLE), NULL) AS z,
    if(state = 'ok', 'POINT (' || x || ' ' || y || ')', NULL) AS wkt
FROM parsed
