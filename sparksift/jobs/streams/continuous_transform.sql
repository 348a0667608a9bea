SELECT client_ip, count(*) AS requests, count(*) FILTER (status >= 500) AS errors, min(ts) AS first_seen,
    max(ts) AS last_seen, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes, avg(duration_ms) AS avg_duration_ms,
    count(DISTINCT session_id) AS sessions
FROM (SELECT DISTINCT * FROM web_requests) WHERE client_ip IS NOT NULL GROUP BY client_ip
