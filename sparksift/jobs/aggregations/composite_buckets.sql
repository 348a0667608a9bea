WITH buckets AS (
    SELECT ts::DATE AS day, service, status, count(*) AS doc_count, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
        row_number() OVER (ORDER BY ts::DATE DESC, service NULLS FIRST, status NULLS FIRST) - 1 AS earlier
    FROM (SELECT DISTINCT * FROM web_requests) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT (earlier // 500 + 1)::INT AS page, (earlier % 500 + 1)::INT AS place, * EXCLUDE (earlier) FROM buckets
