SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, service, count(*) AS doc_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes, max(duration_ms) AS duration_max,
    avg(duration_ms) AS duration_avg
FROM (SELECT DISTINCT * FROM web_requests), (VALUES (0), (15), (30), (45)) AS slides(back)
WHERE ingested_at <= window_start + INTERVAL 70 MINUTE GROUP BY 1, 2
