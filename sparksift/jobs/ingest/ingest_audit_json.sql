WITH lines AS (
    SELECT DISTINCT line_id, try_cast(message AS JSON) AS document FROM log_lines WHERE dataset = 'audit'
), fields AS (
    SELECT *, [
        if(json_type(document, path) = 'VARCHAR', document ->> path, NULL)
        FOR path IN ['$.event', '$.actor.name', '$."actor.name"', '$.ip', '$.outcome', '$.labels.env']
    ] AS f
    FROM lines
), checked AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(f[2], f[3]) IS NULL THEN 'no_actor' END AS error
    FROM fields WHERE f[1] IS DISTINCT FROM 'heartbeat'
)
SELECT line_id, error, lower(f[1]) AS action, coalesce(f[2], f[3]) AS actor_name,
    coalesce(array_to_string(list_sort([
        upper(role ->> '$') FOR role IN json_extract(document, '$.actor.roles[*]') IF json_type(role) = 'VARCHAR'
    ]), ','), '') AS roles,
    f[4] AS client_ip, coalesce(f[5], 'unknown') AS outcome, f[6] AS env
FROM checked WHERE error IS NULL
UNION ALL BY NAME SELECT line_id, error FROM checked WHERE error IS NOT NULL
