WITH letters AS (
    SELECT client_ip, date_trunc('hour', ts) AS bucket_start,
        unnest(regexp_extract_all(url[strpos(url, '?') + 1:], '(?s).')) AS letter
    FROM (SELECT DISTINCT * FROM web_requests) WHERE ts IS NOT NULL AND client_ip IS NOT NULL AND contains(url, '?')
), pooled AS (
    SELECT client_ip, bucket_start, count(*) AS chars, entropy(letter) AS entropy,
        count(*) * entropy(letter) AS info_bits
    FROM letters GROUP BY 1, 2
)
SELECT *, median(info_bits) OVER () AS typical, info_bits > 50 * typical AS is_anomaly FROM pooled
