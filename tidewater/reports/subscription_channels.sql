-- with: clicks_latest, subscription_dim_rows
-- Every started subscription with the channel of its customer's last click in 30 days.
SELECT subscription_id, CAST(date_trunc('month', start_date) AS DATE) AS month, channel
FROM subscription_dim_rows
LEFT JOIN clicks_latest ON _user = customer_id AND day BETWEEN start_date - 30 AND start_date
WHERE start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY clicked DESC NULLS LAST, _id DESC) = 1
