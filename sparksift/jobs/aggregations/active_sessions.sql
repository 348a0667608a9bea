WITH sessions AS (
    SELECT min(ts) AS started_at, max(ts) AS ended_at FROM web_requests
    WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(started_at)), max(ended_at), INTERVAL 1 HOUR)) AS bucket_start
    FROM sessions
)
SELECT bucket_start, count(started_at) AS intersecting,
    count(*) FILTER (started_at >= bucket_start AND ended_at < bucket_start + INTERVAL 1 HOUR) AS within_hour,
    count(*) FILTER (started_at <= bucket_start AND ended_at >= bucket_start + INTERVAL 1 HOUR) AS containing_hour
FROM hours LEFT JOIN sessions ON started_at < bucket_start + INTERVAL 1 HOUR AND ended_at >= bucket_start
GROUP BY bucket_start
