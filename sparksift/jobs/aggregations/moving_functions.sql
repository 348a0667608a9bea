WITH hours AS (
    SELECT host, date_trunc('hour', ts) AS bucket_start, avg(cpu_pct) AS cpu
    FROM host_metrics WHERE host IS NOT NULL AND ts IS NOT NULL AND cpu_pct IS NOT NULL GROUP BY 1, 2
), windows AS (
    SELECT *, list(cpu) OVER (PARTITION BY host ORDER BY bucket_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS w
    FROM hours
)
SELECT host, bucket_start, cpu, list_min(w) AS moving_min, list_max(w) AS moving_max, list_sum(w) AS moving_sum,
    list_avg(w) AS moving_avg, list_stddev_pop(w) AS moving_std,
    list_sum([x * i FOR x, i IN w]) / list_sum([i FOR x, i IN w]) AS linear_avg,
    list_reduce(w, lambda mean, x: 0.3 * x + 0.7 * mean) AS ewma,
    list_reduce([[x, 0] FOR x IN w], lambda s, x: [
        0.3 * x[1] + 0.7 * (s[1] + s[2]), 0.1 * (0.3 * x[1] + 0.7 * (s[1] + s[2]) - s[1]) + 0.9 * s[2]
    ])[1] AS holt
FROM windows
