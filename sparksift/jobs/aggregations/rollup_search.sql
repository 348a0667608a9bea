SELECT ts::DATE AS day, service, count(*) AS doc_count, min(duration_ms) AS duration_min,
    max(duration_ms) AS duration_max, avg(duration_ms) AS duration_avg
FROM (SELECT DISTINCT * FROM web_requests) WHERE ts IS NOT NULL AND status >= 400 GROUP BY 1, 2
