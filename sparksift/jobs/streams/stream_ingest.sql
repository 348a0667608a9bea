SELECT request_id,
    coalesce(if(status >= 500, 'errors-', 'web-') || date_trunc('week', ts)::DATE, 'failed') AS target,
    upper(http_method) AS http_method, string_split(url, '?')[1] AS path, tier
FROM (SELECT DISTINCT * FROM web_requests)
LEFT JOIN (SELECT email, first(tier ORDER BY account_id) AS tier FROM accounts GROUP BY email) USING (email)
WHERE url IS DISTINCT FROM '/health'
