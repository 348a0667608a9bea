WITH actuals AS (
    SELECT client_ip, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, avg(bytes_sent) AS actual
    FROM (SELECT DISTINCT * FROM web_requests)
    WHERE ts IS NOT NULL AND client_ip IS NOT NULL AND bytes_sent IS NOT NULL GROUP BY 1, 2
), centered AS (
    SELECT *, median(actual) OVER (PARTITION BY bucket_start::DATE) AS typical FROM actuals
)
SELECT *, median(abs(actual - typical)) OVER (PARTITION BY bucket_start::DATE) AS mad,
    (actual - typical) / nullif(mad, 0) AS deviation, coalesce(round(abs(deviation), 6) > 20, false) AS is_anomaly
FROM centered
