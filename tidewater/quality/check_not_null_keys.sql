SELECT 'dim_customer' AS model, 'customer_id' AS key_column,
       CAST(count(*) FILTER (WHERE _id IS NULL) AS BIGINT) AS null_rows FROM users
UNION ALL
SELECT 'dim_subscription', 'subscription_id', CAST(count(*) FILTER (WHERE _id IS NULL) AS BIGINT)
FROM (SELECT DISTINCT _id FROM subscriptions)
UNION ALL
SELECT 'fact_order', 'order_id', CAST(count(*) FILTER (WHERE _id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'fact_order', 'customer_id', CAST(count(*) FILTER (WHERE _user IS NULL) AS BIGINT) FROM shop_orders
