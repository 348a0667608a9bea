WITH classes AS (
    SELECT service, status // 100 AS class, sum(bytes_sent) FILTER (status BETWEEN 100 AND 599) AS bytes
    FROM web_requests GROUP BY 1, 2
)
SELECT service, coalesce(string_agg(class || 'xx=' || bytes, ',' ORDER BY class), '') AS ledger,
    coalesce(sum(if(class < 4, bytes, -bytes)), 0)::BIGINT AS net_bytes
FROM classes GROUP BY service
