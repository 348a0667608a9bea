WITH RECURSIVE checks AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, count(*) AS requests,
        count(*) FILTER (status >= 500) AS errors
    FROM (SELECT DISTINCT * FROM web_requests)
    WHERE service IS NOT NULL AND ingested_at <= window_start + INTERVAL 16 MINUTE
    GROUP BY 1, 2 HAVING errors >= 2 AND 5 * errors >= requests
), fired(service, window_start) AS (
    SELECT service, min(window_start) FROM checks GROUP BY service
    UNION ALL
    SELECT checks.service, min(checks.window_start)
    FROM fired JOIN checks ON checks.service = fired.service
        AND checks.window_start >= fired.window_start + INTERVAL 1 HOUR
    GROUP BY checks.service
)
SELECT checks.*, if(fired.service IS NULL, 'throttled', 'fired') AS state
FROM checks LEFT JOIN fired ON checks.service = fired.service AND checks.window_start = fired.window_start
