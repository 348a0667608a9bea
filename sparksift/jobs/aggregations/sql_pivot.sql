SELECT ts::DATE AS day, service,
    avg(duration_ms) FILTER (http_method = 'GET') AS get_ms,
    avg(duration_ms) FILTER (http_method = 'POST') AS post_ms,
    avg(duration_ms) FILTER (http_method = 'PUT') AS put_ms,
    avg(duration_ms) FILTER (http_method = 'DELETE') AS delete_ms
FROM (SELECT DISTINCT * FROM web_requests) WHERE http_method IN ('GET', 'POST', 'PUT', 'DELETE') GROUP BY 1, 2
