WITH met AS (
    SELECT request_id, unnest([
        if(status >= 500, 'failed', NULL), if(duration_ms >= 200, 'slow', NULL),
        if(email IS NOT NULL, 'signed_in', NULL), if(http_method IN ('POST', 'PUT', 'DELETE'), 'write', NULL),
        if(list_contains(tags, 'retry'), 'retry', NULL), if(list_contains(tags, 'mobile'), 'mobile', NULL)
    ]) AS name
    FROM (SELECT DISTINCT * FROM web_requests)
)
SELECT if(a.name = b.name, a.name, a.name || '&' || b.name) AS bucket_key, count(*) AS doc_count
FROM met AS a JOIN met AS b ON a.request_id = b.request_id AND a.name <= b.name GROUP BY 1
