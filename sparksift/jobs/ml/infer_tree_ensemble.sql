WITH margins AS (
    SELECT account_id, (
        if(idle_days >= 30, if(idle_days >= 60, 1.6, 0.2), if(visits >= 10, -1.5, -0.5))
        + if(tickets >= 3, if(basket_avg >= 40, 1.2, 2.0), -0.6)
        + if(tier <> 'free', -0.45, 0.35)
    )::DOUBLE AS margin
    FROM accounts
)
SELECT *, if(margin > 0, 'churn', 'stay') AS predicted_value, 1 / (1 + exp(-abs(margin))) AS top_probability
    FROM margins
