WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract(
        message,
        replace('^(\S+) - (\S+) \[([^\]]*)\] "(\S+) (\S+) \S+" (\d{3}) (\d{1,18}|-) "([^"]*)"$', '\S', '[^\s\v]'),
        ['ip', 'name', 'time', 'method', 'url', 'status', 'bytes', 'agent']
    ) AS f
    FROM log_lines WHERE dataset = 'access'
), checked AS (
    SELECT *, try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') AS ts,
        CASE WHEN coalesce(f.ip, '') = '' THEN 'no_match'
            WHEN ts IS NULL OR NOT regexp_full_match(f.time, '\d\d/\w{3}/\d{4}(:\d\d){3} [+-]\d{4}') THEN 'bad_date'
            WHEN contains(regexp_replace(f.url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN 'bad_url' END AS error
    FROM lines
)
SELECT line_id, 'access-' || ts::DATE AS target, error, ts, f.ip AS client_ip, nullif(f.name, '-') AS user_name,
    f.method AS http_method, url_decode(replace(f.url, '+', ' ')) AS url, f.status::INT AS status,
    nullif(f.bytes, '-')::BIGINT AS bytes_sent, f.agent AS agent
FROM checked WHERE error IS NULL
UNION ALL BY NAME SELECT line_id, 'failed' AS target, error FROM checked WHERE error IS NOT NULL
