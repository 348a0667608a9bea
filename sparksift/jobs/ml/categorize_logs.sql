WITH lines AS (
    SELECT DISTINCT line_id, received_at, split_part(message, chr(10), 1) AS line FROM log_lines
    WHERE dataset = 'app' AND message IS NOT NULL
), tokenized AS (
    SELECT *, [trim(run, '_.-') FOR run IN regexp_extract_all(line, '[\p{L}0-9_.-]+')] AS tokens FROM lines
), calendar AS (
    SELECT list_distinct(flatten(list(string_split(strftime(day, '%a %A %b %B'), ' '))))
        || ['GMT', 'UTC'] AS date_words
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days(day)
)
SELECT coalesce(array_to_string([
        token FOR token IN tokens
        IF NOT (regexp_full_match(token, '[0-9].*|[0-9A-Fa-f.-]*') OR list_contains(date_words, token))
    ], ' '), '') AS category,
    count(*) AS doc_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
    min(line_id) AS example_line_id, max(length(line))::INT AS max_length
FROM tokenized, calendar GROUP BY 1
