WITH cells AS (
    SELECT account_id, unnest(['visits', 'tickets', 'idle_days', 'basket_avg']) AS field,
        unnest([visits, tickets, idle_days, basket_avg]) AS x
    FROM accounts WHERE basket_avg + visits + tickets + idle_days IS NOT NULL
), centered AS (
    SELECT *, x - avg(x) OVER (PARTITION BY field) AS d FROM cells
)
SELECT a.field AS field_a, b.field AS field_b, count(*) AS doc_count, avg(a.x) AS mean, var_samp(a.x) AS variance,
    avg(a.d ^ 3) / nullif(avg(a.d ^ 2) ^ 1.5, 0) AS skewness, avg(a.d ^ 4) / nullif(avg(a.d ^ 2) ^ 2, 0) AS kurtosis,
    covar_samp(a.x, b.x) AS covariance, covariance / nullif(stddev_samp(a.x) * stddev_samp(b.x), 0) AS correlation
FROM centered AS a JOIN centered AS b USING (account_id) GROUP BY a.field, b.field
