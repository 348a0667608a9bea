WITH lines AS (
    SELECT DISTINCT line_id, received_at, regexp_extract(message, '^[^\[]*\[([^\]]*)\]', 1) AS time
    FROM log_lines WHERE dataset = 'access'
), placed AS (
    SELECT coalesce(CASE WHEN regexp_full_match(time, '\d\d/\w{3}/\d{4}(:\d\d){3} [+-]\d{4}')
            THEN 'access-' || try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')::DATE END, 'failed') AS target,
        [received_at < '2024-03-20', received_at >= '2024-03-29',
            received_at >= '2024-03-18' AND received_at < '2024-03-31'] AS delivered,
        list_position(delivered, true) AS first_run
    FROM lines
)
SELECT run_no::INT AS run_no, target, count(*) FILTER (first_run = run_no) AS created_lines,
    count(*) FILTER (first_run < run_no AND delivered[run_no]) AS skipped_lines, count(*) AS stored_lines
FROM placed JOIN range(1, 4) AS runs(run_no) ON first_run <= run_no GROUP BY run_no, target
