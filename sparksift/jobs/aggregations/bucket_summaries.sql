WITH counts AS (
    SELECT service, ts::DATE AS day, count(DISTINCT request_id) AS requests
    FROM web_requests WHERE ts IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT service, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts
        GROUP BY service
), days AS (
    SELECT service, day, coalesce(requests, 0) AS n, min(n) OVER (PARTITION BY service) AS low,
        max(n) OVER (PARTITION BY service) AS high
    FROM grid LEFT JOIN counts USING (service, day)
)
SELECT service, count(*)::INT AS day_count, sum(n)::BIGINT AS total, avg(n) AS mean, stddev_pop(n) AS std_deviation,
    min(n) AS min_count, max(n) AS max_count,
    string_agg(day, ',' ORDER BY day) FILTER (n = low) AS min_days,
    string_agg(day, ',' ORDER BY day) FILTER (n = high) AS max_days,
    list(n ORDER BY n)[(25 * (day_count - 1) + 50) // 100 + 1] AS p25,
    list(n ORDER BY n)[(50 * (day_count - 1) + 50) // 100 + 1] AS p50,
    list(n ORDER BY n)[(95 * (day_count - 1) + 50) // 100 + 1] AS p95
FROM days GROUP BY service
