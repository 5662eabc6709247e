SELECT _id AS order_id, _user AS customer_id, CAST(count(*) AS BIGINT) AS rows
FROM shop_orders
WHERE _user IS NOT NULL AND _user NOT IN (SELECT _id FROM users WHERE _id IS NOT NULL)
GROUP BY 1, 2
