WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM web_requests) WHERE client_ip IS NOT NULL AND ingested_at <= ts + INTERVAL 2 HOUR
)
SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
    count(*) FILTER (status >= 500) AS errors, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY ts) AS visit FROM marked)
GROUP BY client_ip, visit
