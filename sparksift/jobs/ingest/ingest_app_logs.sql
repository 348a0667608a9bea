WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract(
        message, '(?s)^(\[)(.*?)\] \[(.*?)\] \[(.*?)\] (.*)$', ['opening', 'time', 'level', 'logger', 'text']
    ) AS f
    FROM log_lines WHERE dataset = 'app'
), checked AS (
    SELECT *, upper(trim(f.level, ' ')) AS level, CASE
            WHEN regexp_full_match(f.time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(f.time AS TIMESTAMPTZ)
            WHEN regexp_full_match(f.time, '\d{13}') THEN epoch_ms(f.time::BIGINT)::TIMESTAMPTZ
            WHEN regexp_full_match(f.time, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                THEN timezone('Europe/Amsterdam', try_strptime(f.time, '%d/%m/%Y %H:%M:%S'))
        END AS ts,
        CASE WHEN f.opening IS DISTINCT FROM '[' THEN 'no_match' WHEN ts IS NULL THEN 'bad_date' END AS error
    FROM lines WHERE level IS DISTINCT FROM 'DEBUG'
)
SELECT line_id, error, ts, level, f.logger AS logger,
    regexp_replace(regexp_replace(split_part(f.text, chr(10), 1), 'card=\d+', 'card=***', 'g'), '[ \t]+', ' ', 'g')
        AS summary,
    (len(string_split(f.text, chr(10))) - 1)::INT AS trace_lines
FROM checked WHERE error IS NULL
UNION ALL BY NAME SELECT line_id, error FROM checked WHERE error IS NOT NULL
