WITH hours AS (
    SELECT host, date_trunc('hour', ts) AS bucket_start, max(sent_mb) AS counter, max(cpu_pct) AS cpu,
        count(*) AS samples
    FROM host_metrics WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT host, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
    FROM hours GROUP BY host
), changes AS (
    SELECT host, bucket_start, counter - lag(counter) OVER series AS derivative,
        derivative / date_diff('minute', lag(bucket_start) OVER series, bucket_start) AS per_minute
    FROM hours WHERE counter IS NOT NULL WINDOW series AS (PARTITION BY host ORDER BY bucket_start)
)
SELECT host, bucket_start, counter, cpu, derivative, per_minute,
    coalesce(cpu, 0) - lag(coalesce(cpu, 0), 24) OVER filled AS day_diff,
    (sum(samples) OVER filled)::BIGINT AS running_samples, derivative / nullif(cpu, 0) AS mb_per_cpu
FROM grid LEFT JOIN hours USING (host, bucket_start) LEFT JOIN changes USING (host, bucket_start)
WINDOW filled AS (PARTITION BY host ORDER BY bucket_start)
