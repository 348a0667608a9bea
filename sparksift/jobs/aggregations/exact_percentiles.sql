SELECT service, median(duration_ms) AS median, quantile_cont(duration_ms, 0.95) AS p95,
    quantile_cont(duration_ms, 0.99) AS p99, count(*) AS value_count, mad(duration_ms) AS mad
FROM (SELECT DISTINCT * FROM web_requests) WHERE duration_ms IS NOT NULL GROUP BY service
