SELECT session_id, md5(json_object('session_id', session_id)) AS doc_id, count(*) AS requests, min(ts) AS started_at,
    max(ts) AS ended_at, epoch_ms(max(ts)) - epoch_ms(min(ts)) AS span_ms, count(*) FILTER (status >= 500) AS errors,
    errors / requests AS error_rate, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
    count(DISTINCT url) AS distinct_urls, first(url ORDER BY ts, url NULLS LAST) AS entry_url,
    first(url ORDER BY ts DESC, url DESC NULLS LAST) AS exit_url
FROM (SELECT DISTINCT * FROM web_requests) WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
