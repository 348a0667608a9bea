SELECT department, count(*) AS doc_count, count(price) AS price_count, min(price) AS price_min, max(price) AS price_max,
    coalesce(sum(price), 0) AS price_sum, avg(price) AS price_avg, coalesce(sum(price * price), 0) AS sum_of_squares,
    var_pop(price) AS variance, stddev_pop(price) AS std_deviation,
    price_avg + 2 * std_deviation AS upper_bound, price_avg - 2 * std_deviation AS lower_bound,
    avg(coalesce(stock, 0)) AS stock_avg,
    sum(price * stock) / nullif(sum(stock) FILTER (price IS NOT NULL), 0) AS weighted_price,
    coalesce(sum(list_count(tags)), 0)::BIGINT AS tag_values
FROM products GROUP BY department
