-- A state is the level, the trend, and the 24 seasons starting with the next one to be used.
WITH hours AS (
    SELECT host, date_trunc('hour', ts) AS bucket_start, avg(cpu_pct) AS cpu
    FROM host_metrics WHERE host IS NOT NULL AND ts IS NOT NULL AND cpu_pct > 0 GROUP BY 1, 2
), grid AS (
    SELECT host, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
    FROM hours GROUP BY host
), windows AS (
    SELECT *, list(cpu) OVER (PARTITION BY host ORDER BY bucket_start ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS w
    FROM grid ASOF JOIN hours USING (host, bucket_start)
), starts AS (
    SELECT *, list_avg(w[1:24]) AS level, (list_avg(w[25:48]) - level) / 24 AS trend FROM windows WHERE len(w) = 72
), ends AS (
    SELECT host, bucket_start,
        list_reduce([[x] FOR x IN w[25:]], lambda s, x: [
            [l, 0.1 * (l - s[1]) + 0.9 * s[2]] || s[4:] || [0.3 * (x[1] - l) + 0.7 * s[3]]
            FOR l IN [0.3 * (x[1] - s[3]) + 0.7 * (s[1] + s[2])]
        ][1], [level, trend] || [x - level FOR x IN w[1:24]]) AS a,
        list_reduce([[x] FOR x IN w[25:]], lambda s, x: [
            [l, 0.1 * (l - s[1]) + 0.9 * s[2]] || s[4:] || [0.3 * (x[1] / l) + 0.7 * s[3]]
            FOR l IN [0.3 * (x[1] / s[3]) + 0.7 * (s[1] + s[2])]
        ][1], [level, trend] || [x / level FOR x IN w[1:24]]) AS m
    FROM starts
)
SELECT host, bucket_start, cpu, a[1] + a[2] + a[3] AS additive, (m[1] + m[2]) * m[3] AS multiplicative
FROM windows LEFT JOIN ends USING (host, bucket_start)
