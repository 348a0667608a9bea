SELECT date_trunc('hour', ts) AS hour_start, service, status, floor(bytes_sent / 10000)::BIGINT * 10000 AS size_bucket,
    count(*) AS doc_count, min(duration_ms) AS duration_min, max(duration_ms) AS duration_max,
    coalesce(sum(duration_ms), 0) AS duration_sum, count(duration_ms) AS duration_count
FROM (SELECT DISTINCT * FROM web_requests) WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4
