WITH active AS (
    SELECT DISTINCT email, date_trunc('hour', ts) AS bucket_start, ts::DATE AS day, hour(ts) AS of_day,
        24 * dayofweek(ts) + hour(ts) AS of_week
    FROM web_requests WHERE email IS NOT NULL AND ts IS NOT NULL
)
SELECT a.email, a.bucket_start, count(b.email) AS others,
    count(*) FILTER (abs(a.of_day - b.of_day) NOT BETWEEN 3 AND 21) AS near_day,
    count(*) FILTER (abs(a.of_week - b.of_week) NOT BETWEEN 3 AND 165) AS near_week,
    ln((others + 1) / (near_day + 1)) AS day_surprise, ln((others + 1) / (near_week + 1)) AS week_surprise,
    others >= 10 AND near_day = 0 AS is_anomaly
FROM active AS a LEFT JOIN active AS b ON a.email = b.email AND a.day <> b.day GROUP BY 1, 2
