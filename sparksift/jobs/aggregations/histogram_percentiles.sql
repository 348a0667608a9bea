WITH pairs AS (
    SELECT service, ts::DATE AS day, unnest(latency.vals) AS value, unnest(latency.counts) AS seen
    FROM host_metrics WHERE ts IS NOT NULL
), running AS (
    SELECT *, sum(seen) OVER (PARTITION BY service, day ORDER BY value) AS so_far,
        sum(seen) OVER (PARTITION BY service, day) AS total
    FROM pairs WHERE value IS NOT NULL AND seen > 0
)
SELECT service, day, total::BIGINT AS total_count,
    min(value) FILTER (100 * so_far >= 50 * total) AS p50,
    min(value) FILTER (100 * so_far >= 95 * total) AS p95,
    min(value) FILTER (100 * so_far >= 99 * total) AS p99,
    100 * sum(if(value <= 100, seen, 0)) / total AS rank_100
FROM running GROUP BY service, day, total
