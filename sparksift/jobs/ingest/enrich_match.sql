SELECT request_id, matches[1].account_id AS account_id, matches[1].tier AS tier, matches[1].country AS country,
    [account.account_id FOR account IN matches[:3]] AS account_ids
FROM (SELECT DISTINCT * FROM web_requests)
LEFT JOIN (SELECT email, list(accounts ORDER BY account_id) AS matches FROM accounts GROUP BY email) USING (email)
