WITH units(bucket_unit, zone, step) AS (
    VALUES ('day', 'Europe/Amsterdam', INTERVAL 1 DAY), ('week', 'Europe/Amsterdam', INTERVAL 7 DAY),
        ('month', 'Europe/Amsterdam', INTERVAL 1 MONTH), ('90m', 'UTC', INTERVAL 90 MINUTE)
), buckets AS (
    SELECT bucket_unit, service, time_bucket(step, timezone(zone, ts)) AS local_start, count(*) AS requests,
        avg(duration_ms) AS avg_duration_ms
    FROM (SELECT DISTINCT * FROM web_requests), units WHERE ts IS NOT NULL AND service IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT bucket_unit, service, zone, unnest(generate_series(min(local_start), max(local_start), step)) AS local_start
    FROM buckets JOIN units USING (bucket_unit) GROUP BY bucket_unit, service, zone, step
)
SELECT bucket_unit, service, timezone(zone, local_start) AS bucket_start, coalesce(requests, 0) AS doc_count,
    avg_duration_ms
FROM grid LEFT JOIN buckets USING (bucket_unit, service, local_start)
