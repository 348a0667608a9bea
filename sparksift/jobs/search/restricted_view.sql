SELECT reader, account_id, if(is_support, email, NULL) AS email, country, if(is_analyst, tier, NULL) AS tier,
    if(is_analyst, yearly_spend, NULL) AS yearly_spend
FROM accounts, (VALUES ('support', true, false), ('analyst', false, true), ('both', true, true))
    AS readers(reader, is_support, is_analyst)
WHERE is_support AND country IN ('XA', 'XB') OR is_analyst AND tier IS DISTINCT FROM 'free'
