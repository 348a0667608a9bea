WITH steps(chosen_interval, step) AS (
    VALUES ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE), ('30m', INTERVAL 30 MINUTE), ('1h', INTERVAL 1 HOUR),
        ('3h', INTERVAL 3 HOUR), ('12h', INTERVAL 12 HOUR), ('1d', INTERVAL 1 DAY), ('week', INTERVAL 7 DAY),
        ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)
), buckets AS (
    SELECT chosen_interval, step, time_bucket(step, ts::TIMESTAMP) AS bucket, count(*) AS requests
    FROM (SELECT DISTINCT * FROM web_requests), steps WHERE ts IS NOT NULL GROUP BY ALL
), grids AS (
    SELECT chosen_interval, step, generate_series(min(bucket), max(bucket), step) AS starts
    FROM buckets GROUP BY chosen_interval, step
), chosen AS (
    SELECT * FROM grids, (VALUES (10), (100), (1000)) AS budgets(budget)
    WHERE len(starts) <= budget OR chosen_interval = 'year'
    QUALIFY row_number() OVER (PARTITION BY budget ORDER BY step) = 1
)
SELECT budget, bucket::TIMESTAMPTZ AS bucket_start, chosen_interval, coalesce(requests, 0) AS doc_count
FROM (SELECT budget, chosen_interval, unnest(starts) AS bucket FROM chosen)
LEFT JOIN buckets USING (chosen_interval, bucket)
