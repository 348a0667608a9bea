WITH used AS (
    SELECT service, status, client_ip, date_trunc('hour', ts) AS hour,
        count(*) OVER (PARTITION BY service, status, client_ip) AS own
    FROM (SELECT DISTINCT * FROM web_requests)
    WHERE ts IS NOT NULL AND service IS NOT NULL AND status IS NOT NULL AND client_ip IS NOT NULL
), services AS (
    SELECT service, count(DISTINCT hour) AS h, count(DISTINCT client_ip) AS c FROM used GROUP BY service
)
SELECT service, status, count(DISTINCT hour) AS hours_seen, count(DISTINCT client_ip) AS clients,
    ln(h / hours_seen) AS time_rarity, ln(c / clients) AS population_rarity, hours_seen * 50 <= h AS is_rare,
    first(client_ip ORDER BY own DESC, client_ip) AS top_client, max(own) AS top_client_requests
FROM used JOIN services USING (service) GROUP BY service, status, h, c
