WITH visible AS (
    SELECT 'web_requests' AS index_name, request_id AS doc_id, ts, service, status, NULL AS cpu_pct, 2::DOUBLE AS score
    FROM web_requests WHERE status >= 500
    UNION ALL
    SELECT 'host_metrics', sample_id, ts, service, NULL, cpu_pct, 1 FROM host_metrics WHERE cpu_pct >= 40
)
SELECT * FROM visible WHERE date_trunc('week', timezone('Europe/Amsterdam', ts)) = DATE '2024-03-25'
