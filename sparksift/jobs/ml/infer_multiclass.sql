WITH choices AS (
    SELECT account_id,
        CASE WHEN basket_avg >= 55 THEN 2 WHEN basket_avg >= 35 THEN 1 ELSE 0 END AS by_basket,
        CASE WHEN visits >= 40 THEN 2 WHEN visits >= 20 THEN 1 ELSE 0 END AS by_visits,
        CASE WHEN yearly_spend >= 380 THEN 2 WHEN yearly_spend >= 170 THEN 1 ELSE 0 END AS by_spend
    FROM accounts
), votes AS (
    SELECT account_id, number, class_name,
        exp(1.5 * (by_basket = number)::INT + 0.5 * (by_visits = number)::INT + 2 * (by_spend = number)::INT) AS odds
    FROM choices, (VALUES (0, 'free'), (1, 'plus'), (2, 'pro')) AS classes(number, class_name)
)
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY odds DESC, number))::INT AS rank, class_name,
    odds / sum(odds) OVER (PARTITION BY account_id) AS class_probability
FROM votes QUALIFY rank <= 2
