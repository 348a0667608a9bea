SELECT product_id, count(*) AS times_requested, doc_version IS NOT NULL AS found, doc_version, title, price
FROM ratings LEFT JOIN products USING (product_id) GROUP BY ALL
