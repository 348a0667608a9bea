SELECT left(whole, size) AS path, count(*) AS doc_count, count(*) FILTER (size = length(whole)) AS exact_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT request_id, bytes_sent, split_part(url, '?', 1) AS whole FROM web_requests),
    unnest(generate_series(1, length(whole))) AS sizes(size)
WHERE substr(whole, size + 1, 1) IN ('', '/') GROUP BY 1
