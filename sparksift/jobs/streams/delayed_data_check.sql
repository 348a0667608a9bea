SELECT bucket_start, count(*) FILTER (ingested_at <= bucket_start + INTERVAL 17 MINUTE) AS finalized_count,
    count(*) AS actual_count, actual_count - finalized_count AS missed,
    ceil(epoch(max(ingested_at)) - epoch(bucket_start) - 900)::BIGINT AS needed_delay_s
FROM (SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start FROM web_requests WHERE ts IS NOT NULL)
GROUP BY bucket_start HAVING missed > 0
