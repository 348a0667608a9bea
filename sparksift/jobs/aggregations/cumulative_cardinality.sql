WITH visits AS (
    SELECT service, ts::DATE AS day, email, min(ts::DATE) OVER (PARTITION BY service, email) AS first_day
    FROM web_requests WHERE ts IS NOT NULL AND service IS NOT NULL
), grid AS (
    SELECT service, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM visits
        GROUP BY service
), days AS (
    SELECT service, day, count(DISTINCT email) AS daily_users,
        count(DISTINCT email) FILTER (day = first_day) AS new_users
    FROM grid LEFT JOIN visits USING (service, day) GROUP BY service, day
)
SELECT *, (sum(new_users) OVER (PARTITION BY service ORDER BY day))::BIGINT AS total_users FROM days
