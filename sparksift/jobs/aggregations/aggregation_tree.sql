WITH requests AS (
    SELECT service, url, status, coalesce(bytes_sent, 0) AS bytes FROM (SELECT DISTINCT * FROM web_requests)
), services AS (
    SELECT service, count(*) AS doc_count, sum(bytes) AS total_bytes, sum(count(*)) OVER () AS valued,
        row_number() OVER (ORDER BY count(*) DESC, service) AS rank
    FROM requests WHERE service IS NOT NULL GROUP BY service QUALIFY rank <= 5
), urls AS (
    SELECT service, url, count(*) AS doc_count, sum(bytes) AS total_bytes,
        sum(count(*)) OVER (PARTITION BY service) AS valued,
        row_number() OVER (PARTITION BY service ORDER BY count(*) < 2, sum(bytes) DESC, url) AS rank
    FROM requests SEMI JOIN services USING (service)
    WHERE url IS NOT NULL GROUP BY service, url QUALIFY rank <= 10 AND count(*) >= 2
), statuses AS (
    SELECT service, url, status, count(*) AS doc_count, sum(bytes) AS total_bytes,
        sum(count(*)) OVER (PARTITION BY service, url) AS valued,
        row_number() OVER (PARTITION BY service, url ORDER BY status) AS rank
    FROM requests SEMI JOIN urls USING (service, url)
    WHERE status IS NOT NULL GROUP BY service, url, status QUALIFY rank <= 3
), kept AS (
    SELECT 1 AS depth, [] AS parent, * FROM services
    UNION ALL BY NAME SELECT 2 AS depth, [service] AS parent, * FROM urls
    UNION ALL BY NAME SELECT 3 AS depth, [service, url] AS parent, * FROM statuses
)
SELECT depth, service, url, status, rank::INT AS rank, doc_count, total_bytes::BIGINT AS total_bytes,
    (valued - sum(doc_count) OVER (PARTITION BY parent))::BIGINT AS other_count
FROM kept
