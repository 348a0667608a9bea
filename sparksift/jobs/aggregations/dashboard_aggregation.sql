WITH requests AS (
    SELECT DISTINCT request_id, ts::DATE AS day, service, status, duration_ms, bytes_sent, client_ip
    FROM web_requests WHERE ts IS NOT NULL
), slowest AS (
    SELECT day, service FROM requests WHERE service IS NOT NULL GROUP BY day, service
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY round(avg(duration_ms), 6) DESC NULLS LAST, service) <= 3
), ranges(status_range, low, high) AS (
    VALUES ('ok', -1e10, 400), ('failed', 400, 1e10), ('server', 500, 1e10)
), placed AS (
    SELECT 1 AS depth, * EXCLUDE (service)
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM requests)
    LEFT JOIN requests USING (day)
    UNION ALL BY NAME SELECT 2 AS depth, * FROM slowest JOIN requests USING (day, service)
    UNION ALL BY NAME SELECT 3 AS depth, s.*, status_range, r.* EXCLUDE (day, service)
    FROM slowest AS s CROSS JOIN ranges
    LEFT JOIN requests AS r ON r.day = s.day AND r.service = s.service AND status >= low AND status < high
)
SELECT depth, day, service, status_range, count(request_id) AS doc_count, avg(duration_ms) AS avg_duration_ms,
    median(duration_ms) AS median_duration_ms, max(bytes_sent) AS max_bytes, count(DISTINCT client_ip) AS clients
FROM placed GROUP BY depth, day, service, status_range
